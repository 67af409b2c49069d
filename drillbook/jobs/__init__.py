"""Idempotent batch jobs that read input paths and write output tables. Restarts and reruns yield the same tables."""
