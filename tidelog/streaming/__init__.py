"""Structured Streaming jobs: the consumer, its processors, and the publisher."""

from tidelog.streaming.consumer import consume, drain, freeze_start_positions

__all__ = ["consume", "drain", "freeze_start_positions"]
