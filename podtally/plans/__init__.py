"""Composite jobs and the per-table-folder entry points."""
