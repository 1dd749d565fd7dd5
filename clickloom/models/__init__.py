"""Graph analytics and machine learning models for audience data.

Entry points taking `(spark, data_dir)` run one model on the input tables in `data_dir`. Each delegates
to a function that accepts DataFrames, such as warehouse tables.
"""
