"""Data quality jobs that validate keys, rules and totals, reporting violations instead of failing fast."""
