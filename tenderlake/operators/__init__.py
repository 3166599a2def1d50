"""Skew-resistant relational operators that stay balanced when a single key holds a large share of the rows."""
