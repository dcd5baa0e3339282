"""Batch entry points that read inputs, write tables and record their runs."""
