"""Table readers, dated snapshots, recursive Parquet input, report and run-log sinks."""
