"""Jobs of the churn flow: each composes operators over the flow's tables.

Every job function takes ``(spark, data_dir)`` (the folder holding the input
Parquet tables) plus optional arguments, and returns a DataFrame.
"""
