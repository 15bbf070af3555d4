"""Structured Streaming versions of the scoring and monitoring jobs.

None of these jobs sets a watermark, so late data is never dropped. The final tables are
independent of arrival order, micro-batch boundaries and restarts.
"""
