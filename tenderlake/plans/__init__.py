"""Jobs that move data through the pipeline stages: CSV files, raw lake, marts and warehouse."""
