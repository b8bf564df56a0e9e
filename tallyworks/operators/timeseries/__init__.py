"""Operators for multiple regularly spaced time series stored in one long-format table.

No operator loads an entire series into one task. Series are partitioned into time blocks, and each
block overlaps its neighbours by only the rows that its window frames need.
"""
