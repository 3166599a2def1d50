"""Writers for scratch tables, Parquet folders, incremental tables, the raw lake and the warehouse."""
