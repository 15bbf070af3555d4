"""Run tracking, model artifacts and the model registry, all stored as warehouse tables.

These tables do not support concurrent writers.
"""
