"""Cleaning rules and the four finance marts.

Functions that take DataFrames or raw tables keep amounts as exact decimals. Functions that take ``(spark,
lake_dir)`` are query entry points and return amounts as doubles.
"""
