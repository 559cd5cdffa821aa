"""Jobs that write: ingest, refresh of chart-ready datasets, incremental merges, extracts and
statement files.  Output folders are arguments; writes are idempotent (re-running a unit of
work replaces its output) and resumable where the job spans many units."""
