"""Data quality checks for raw downloads and stored histories. Run before relying on any metric."""
