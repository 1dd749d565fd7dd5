"""Jobs that load, build and maintain the stored tables.

Each `(spark, data_dir, output_dir)` function runs one job: it reads the input tables from `data_dir`, writes
its tables to `output_dir` (a new scratch directory by default), and returns the result read back from storage.
The lower-level functions it calls operate on the tables of an existing warehouse instead.
"""
