"""Output sinks: the Parquet store and relational databases."""
