"""Operators: DataFrame-in, DataFrame-out building blocks (CSR, degrees, message passing, ranking, run analytics)."""
