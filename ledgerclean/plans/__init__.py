"""Composite jobs and reports, and ``sales`` with one entry per job."""
