"""Structured Streaming jobs. None uses a watermark, because late-arriving ratings must never be dropped."""
