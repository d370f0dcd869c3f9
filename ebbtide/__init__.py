"""ebbtide: a Spark-native customer-churn data flow.

Ingest two customer feeds, merge them into one current record per customer,
validate and profile the batch, prepare features, train and compare churn
classifiers, score in batch or as a stream, publish the predictions and report
on the resulting tables. Every step is a DataFrame operator that Spark plans
and distributes; only small statistics and model parameters reach the driver.

Layout:

- ``functions``: column expressions (text parsing, normalisation, flags).
- ``sources``: feed readers and conformers, table storage, CSV and JDBC I/O.
- ``operators``: reusable DataFrame operators (dedupe, profiling, validation,
  feature engineering, evaluation, models).
- ``plans``: the jobs that compose operators over the flow's tables.
- ``streaming``: Structured Streaming versions of ingest, upsert, counts and
  scoring.
"""

__version__ = "0.1.0"
