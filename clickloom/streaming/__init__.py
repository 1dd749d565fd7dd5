"""Structured Streaming jobs that incrementally update tables as files arrive.

Shards can arrive days late and be re-exported weeks later, so no job sets a watermark or drops late data.
State that grows with event volume could never be evicted from a state store, so it is kept in partitioned
tables instead. Each micro-batch reads and rewrites only the affected partitions.

Each `keep_` function takes a stream and the `Output` for its tables and checkpoint, and returns a
`DataStreamWriter`; the caller sets the trigger and starts the query. Functions that take `(spark, data_dir)`
replay an input table through one of these writers and return the resulting table.
"""
