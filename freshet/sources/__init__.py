"""Sources and sinks: Parquet tables, CSV snapshots and the seen-URL ledger."""
