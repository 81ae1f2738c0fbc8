"""Streaming and incremental maintenance of daily tables."""
