"""Batch jobs that read, transform and publish data. Failed or interrupted jobs are safe to rerun."""
