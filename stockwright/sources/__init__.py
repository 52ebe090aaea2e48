"""Read extracts from a directory of Parquet, CSV or Excel files, or from a table of deliveries."""
