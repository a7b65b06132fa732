"""Whole-table operators: DataFrames in, DataFrames out; no collects, no clock, no network."""
