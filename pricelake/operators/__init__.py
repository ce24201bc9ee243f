"""Operators: reusable DataFrame -> DataFrame steps (reshaping, versions, time series)."""
