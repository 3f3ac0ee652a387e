"""Data sources: Parquet directories, catalog schemas, Spark connectors, JDBC and REST endpoints."""
