"""Input readers and table storage: Parquet folders, CSV deliveries and the table store."""
