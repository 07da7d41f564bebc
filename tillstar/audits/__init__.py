"""Data quality checks and profiling for each layer. They report issues without modifying the audited data."""
