"""Batch jobs. Each writes its tables to an output directory and is safe to rerun."""
