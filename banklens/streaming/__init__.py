"""Structured Streaming jobs over arriving feed lines and ledger entries.  Every job keeps its
progress (and any aggregation state) in a checkpoint folder, and writes with an exactly-once or
idempotent sink, so a restart after a stop neither loses nor doubles rows."""
