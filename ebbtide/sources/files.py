"""CSV input and output.

Written files follow RFC 4180 quoting (a quote inside a value is doubled),
keep leading and trailing spaces, write NULL as an empty unquoted field and
empty text as ``""``, so text comes back exactly when read with the same
options.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_tokens: Iterable[str] = ()) -> DataFrame:
    """Read CSV with a header; infer types only when no schema is given.

    ``null_tokens`` (such as ``NA``) become NULL in every string column before
    any casting.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    tokens = list(null_tokens)
    if tokens:
        df = df.withColumns({
            f.name: F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name))
            for f in df.schema.fields if isinstance(f.dataType, T.StringType)})
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder of part files with a header line; replaces the folder."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


# Reading: the parser hands an unquoted empty field over as ``nullValue`` and a
# quoted empty field as ``emptyValue``. A null marker that never occurs in text
# keeps the two apart, so NULL and empty text both come back as written.
READ_NULL_MARKER = "\u0000"


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written CSV folder back with every field as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", READ_NULL_MARKER).option("emptyValue", "")
            .schema(schema).csv(path))
