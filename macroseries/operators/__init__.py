"""Keyed time-series operators.

Each takes a DataFrame with key columns, a date column and a value column and
returns a DataFrame; windows are partitioned by the keys and ordered by date,
so work spreads over series and never funnels into a single partition.
"""
