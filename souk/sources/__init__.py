"""Typed table scans, the API call log, and writers."""
