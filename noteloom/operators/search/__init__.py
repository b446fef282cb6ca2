"""Batch search operators that process a table of requests in one job."""
