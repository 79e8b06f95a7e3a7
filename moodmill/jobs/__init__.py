"""Batch jobs that load, rescore and maintain the stores."""
