"""Reading the raw inputs and conforming the two customer feeds.

Feed A is a weekly text extract: every column arrives as text and is parsed
here with built-in expressions. Feed B is the typed result of a warehouse
query. Both are conformed to the customer record plus ``extracted_at`` and
``updated_at``; rows whose key is missing or longer than the declared key
length are routed to quarantine with a reason instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide import presets as P
from ebbtide.functions.text import decimal_from_text, nan_to_null, whole_number_from_text

FEED_A_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in [
        "CustomerID", "Age", "Gender", "TenureInMonths", "MonthlyCharge", "TotalCharges",
        "Contract", "PaymentMethod", "City", "InternetType", "ChurnReason"]]
    + [T.StructField("extracted_at", T.TimestampType(), True),
       T.StructField("updated_at", T.TimestampType(), True)])

FEED_B_SCHEMA = T.StructType([
    T.StructField("CustomerID", T.StringType(), True),
    T.StructField("Age", T.IntegerType(), True),
    T.StructField("Gender", T.StringType(), True),
    T.StructField("TenureInMonths", T.IntegerType(), True),
    T.StructField("MonthlyCharge", T.DoubleType(), True),
    T.StructField("TotalCharges", T.DoubleType(), True),
    T.StructField("Contract", T.StringType(), True),
    T.StructField("PaymentMethod", T.StringType(), True),
    T.StructField("InternetType", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

TRAINING_SCHEMA = T.StructType([
    T.StructField("source_line", T.LongType(), True),
    T.StructField("CustomerID", T.StringType(), True),
    T.StructField("Age", T.IntegerType(), True),
    T.StructField("Gender", T.StringType(), True),
    T.StructField("Tenure", T.IntegerType(), True),
    T.StructField("MonthlyCharges", T.DoubleType(), True),
    T.StructField("TotalCharges", T.DoubleType(), True),
    T.StructField("ContractType", T.StringType(), True),
    T.StructField("PaymentMethod", T.StringType(), True),
    T.StructField("Churn", T.StringType(), True),
])

# The conformed record with its two times.
CONFORMED_COLUMNS = P.RECORD_COLUMNS + ["extracted_at", "updated_at"]
CONFORMED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if P.RECORD_TYPES[c] == "string" else
                   (T.IntegerType() if P.RECORD_TYPES[c] == "int" else T.DoubleType()), True)
     for c in P.RECORD_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType(), True),
       T.StructField("updated_at", T.TimestampType(), True)])

REASON = "quarantine_reason"


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one input table (``<data_dir>/<name>.parquet``)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed A with its declared all-text schema."""
    return load_table(spark, data_dir, "feed_a_extract", FEED_A_SCHEMA)


def read_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed B query result (no row cap)."""
    return load_table(spark, data_dir, "feed_b_query_rows", FEED_B_SCHEMA)


def read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training extract with its declared schema."""
    return load_table(spark, data_dir, "churn_training_rows", TRAINING_SCHEMA)


def key_problem(key: Column, max_length: int = P.KEY_MAX_LENGTH) -> Column:
    """Why a key cannot be stored: ``null_key``, ``key_too_long`` or NULL when fine."""
    return (F.when(key.isNull(), F.lit("null_key"))
            .when(F.length(key) > max_length, F.lit("key_too_long"))
            .otherwise(F.lit(None).cast("string")))


def conform_feed_a(raw: DataFrame, null_tokens=tuple(P.NULL_TOKENS)) -> DataFrame:
    """Typed record of the text feed, before quarantine, with a reason column.

    Numbers are trimmed of spaces; null tokens and blanks become NULL; whole
    numbers (``45`` or ``45.0``) fill Age and Tenure, plain decimals fill the
    charges, and any other text (``$12.50``) becomes NULL. Keys and categories
    keep their exact text.
    """
    return raw.select(
        F.col("CustomerID"),
        whole_number_from_text("Age", null_tokens).alias("Age"),
        F.col("Gender"),
        whole_number_from_text("TenureInMonths", null_tokens).alias("Tenure"),
        decimal_from_text("MonthlyCharge", null_tokens).alias("MonthlyCharges"),
        decimal_from_text("TotalCharges", null_tokens).alias("TotalCharges"),
        F.col("Contract").alias("ContractType"),
        F.col("PaymentMethod"),
        F.col("extracted_at"),
        F.col("updated_at"),
        key_problem(F.col("CustomerID")).alias(REASON),
    )


def conform_feed_b(raw: DataFrame) -> DataFrame:
    """Typed record of the warehouse feed, before quarantine, with a reason column.

    NaN charges become NULL; ``extracted_at`` is the load time.
    """
    return raw.select(
        F.col("CustomerID"),
        F.col("Age").cast("int"),
        F.col("Gender"),
        F.col("TenureInMonths").cast("int").alias("Tenure"),
        nan_to_null(F.col("MonthlyCharge").cast("double")).alias("MonthlyCharges"),
        nan_to_null(F.col("TotalCharges").cast("double")).alias("TotalCharges"),
        F.col("Contract").alias("ContractType"),
        F.col("PaymentMethod"),
        F.col("loaded_at").alias("extracted_at"),
        F.col("updated_at"),
        key_problem(F.col("CustomerID")).alias(REASON),
    )


def storable_key(key: Column, max_length: int = P.KEY_MAX_LENGTH) -> Column:
    """The key is present and fits the declared length (the scan gets IsNotNull)."""
    return key.isNotNull() & (F.length(key) <= max_length)


def kept_rows(conformed: DataFrame) -> DataFrame:
    """Rows with a storable key, in the conformed column order."""
    return conformed.where(storable_key(F.col(P.KEY))).select(*CONFORMED_COLUMNS)


def quarantined_rows(conformed: DataFrame) -> DataFrame:
    """Rows with a NULL or over-long key, with the reason."""
    return conformed.where(~storable_key(F.col(P.KEY)))


def conformed_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both feeds conformed, valid keys only: ``(feed_a, feed_b)``."""
    a = kept_rows(conform_feed_a(read_feed_a(spark, data_dir)))
    b = kept_rows(conform_feed_b(read_feed_b(spark, data_dir)))
    return a, b
