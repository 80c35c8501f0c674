"""Batch jobs that read input paths and write output paths. Each is safe to rerun after an interruption."""
