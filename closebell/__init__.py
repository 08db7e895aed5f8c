"""Daily equity prices on Spark: ingestion, cleaning, indicators, audited loads and reports."""
