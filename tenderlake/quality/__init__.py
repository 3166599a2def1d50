"""Data quality checks for issues that cleaning would mask: invalid deliveries, unparseable values and key violations."""
