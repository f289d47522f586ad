"""Structured Streaming ingestion of lead and won-deal exports."""

from leadflow.streaming import feeds

__all__ = ["feeds"]
