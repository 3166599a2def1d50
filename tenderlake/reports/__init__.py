"""Metrics, charts and tables for the finance dashboard."""
