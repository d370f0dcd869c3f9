"""The flow's tables in Spark's catalog, for users who query them by name.

Each table is declared with column types and comments and filled from the table
store of a weekly run; the report then asks the catalog what it holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.plans.ingest import staging_rows
from ebbtide.plans.retention import T_TRAINING
from ebbtide.plans.weekly import run_weekly
from ebbtide.session import fresh_work_dir
from ebbtide.sources import tables
from ebbtide.sources.feeds import read_training
from ebbtide.sources.tables import ColumnSpec, TableContract, TableStore

STAGING = (P.T_FEED_A_STAGING, P.T_FEED_B_STAGING)

COMMENTS = {
    P.T_FEED_A_STAGING: "Conformed rows of the weekly customer file",
    P.T_FEED_B_STAGING: "Conformed rows of the warehouse query",
    P.T_BATCH: "Current record of each customer",
    P.T_MASTER: "Customer batches by the week of their latest extract",
    P.T_FEATURES: "Model features of each customer",
    P.T_PREDICTIONS: "Scores of the last scoring run",
    P.T_OUTPUT: "Customer records with their predictions",
    T_TRAINING: "Labelled customer records for training",
    "CustomerID": "Customer key", "Age": "Age in years", "Gender": "Gender as the source spells it",
    "Tenure": "Months as a customer", "MonthlyCharges": "Charge of a month",
    "TotalCharges": "All charges so far", "ContractType": "Length of the contract",
    "PaymentMethod": "How the customer pays", "Churn": "Whether the customer left",
    "extracted_at": "When the source row was extracted", "updated_at": "When the source row last changed",
    "source": "Feed that the record comes from", "batch_id": "Week of the batch",
    "source_line": "Line of the row in the extract", "Churn_Prediction": "Predicted label",
    "Churn_Confidence": "Probability of leaving",
}


def contract_of(rows: DataFrame, comment: str = "") -> TableContract:
    """A declaration with the columns and types of ``rows`` and the known comments."""
    return TableContract(
        tuple(ColumnSpec(name, kind, comment=COMMENTS.get(name, "")) for name, kind in rows.dtypes),
        comment=comment)


def fill_catalog(spark: SparkSession, contents: dict[str, DataFrame]) -> None:
    """Declare each ``schema.table`` if absent and replace its rows."""
    for name, rows in contents.items():
        schema = name.split(".")[0]
        tables.declare_schema(spark, schema, fresh_work_dir(spark, f"catalog-{schema}"))
        tables.declare_table(spark, name, contract_of(rows, COMMENTS.get(name, "")))
        tables.overwrite_table(rows, name)


def catalog_report(spark: SparkSession, schemas: list[str]) -> DataFrame:
    """One row per catalog table of ``schemas``: its columns, files, bytes and rows."""
    found = [(r["schema_name"], r["table_name"]) for r in tables.table_inventory(spark, schemas).collect()]
    rows = []
    for schema, table in found:
        name = f"{schema}.{table}"
        columns = F.array(*[F.lit(f"{c} {kind}") for c, kind in spark.table(name).dtypes])
        rows.append(tables.table_detail(spark, [name]).select(
            F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), columns.alias("columns"),
            F.col("num_files").alias("n_files"), F.col("size_in_bytes").alias("n_bytes"),
            F.col("num_rows").alias("n_rows")))
    return reduce(DataFrame.unionByName, rows)


def catalog_table_report(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bring the tables of one weekly run into the catalog and list what it holds."""
    store = store or TableStore(spark, fresh_work_dir(spark, "catalog-run"))
    run_weekly(spark, data_dir, store, predictions="stored")
    contents = {name: staging_rows(store, name) if name in STAGING else store.read(name)
                for name in P.WEEKLY_TABLES}
    fill_catalog(spark, contents | {T_TRAINING: read_training(spark, data_dir)})
    return catalog_report(spark, sorted({name.split(".")[0] for name in contents}))
