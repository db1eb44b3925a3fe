"""Writers: Parquet bar tables, staging, outbox and audit tables, JDBC."""
