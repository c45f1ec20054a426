"""Batch jobs and reports, one module per subject."""
