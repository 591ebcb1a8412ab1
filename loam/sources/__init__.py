"""Reading feeds (Parquet, CSV, JDBC) and writing tables."""
