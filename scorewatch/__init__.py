"""Train regression models, score tables and monitor predictions for drift on Spark."""

from scorewatch.spec import PURCHASES, FeatureSpec

__all__ = ["PURCHASES", "FeatureSpec"]
