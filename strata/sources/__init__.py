"""Reading and writing tables: feeds, landing files, CSV and Parquet layers."""
