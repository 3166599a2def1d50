"""Payment analytics for an online marketplace on Apache Spark: from CSV exports to finance marts and reports."""

__version__ = "0.1.0"
