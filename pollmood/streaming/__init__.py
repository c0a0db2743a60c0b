"""Structured Streaming jobs. None uses a watermark, because rows can arrive years late and must not be dropped."""
