"""Sources and sinks: schemas, parquet/catalog tables, CSV scans, ZIP archives."""
