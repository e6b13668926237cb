"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark: tiers are lifetime metrics, so events count however late they arrive. Every
job returns its running query. Without an ``interval``, it processes the available data and stops;
the next run on the same store resumes from the checkpoint.
"""
