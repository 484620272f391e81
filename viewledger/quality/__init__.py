"""Data quality checks, per-layer quality gates, and diagnostic reports for gate failures."""
