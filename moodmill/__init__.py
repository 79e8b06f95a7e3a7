"""Emotion analytics for short social posts, on Apache Spark."""
