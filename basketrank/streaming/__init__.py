"""Structured Streaming jobs: month-log ingestion, running counts and ratings.

Every sink writes one folder per micro-batch. A batch that is replayed after a restart
adds a newer version of its output, which readers take; checkpoints record progress.
"""
