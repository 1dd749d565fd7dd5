"""Reports on audience, acquisition, content and accounts.

Each entry point takes `(spark, data_dir)` and runs one report on the input tables in `data_dir`. It
delegates to a transformation that takes DataFrames, so it can also be applied to warehouse tables.
"""
