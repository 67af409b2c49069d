"""Structured Streaming jobs that incrementally process files from landing directories.

Each call processes the data that arrived since the previous run and returns the job's table, so it can
run on any schedule. Checkpoints are stored under the job's output directory, and batch labels make
writes idempotent: a job can be stopped at any point without losing or double-counting data.
"""
