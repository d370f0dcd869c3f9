"""Reports over the two customer feeds: weekly volume, key overlap, hot keys,
field disagreements, column profiles, distinct values and duplicate removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.functions.dates import utc_monday
from ebbtide.operators import profile
from ebbtide.operators.dedupe import drop_duplicate_rows as distinct_rows
from ebbtide.operators.dedupe import pick_per_key
from ebbtide.plans.ingest import RECORD_TIEBREAK_SQL
from ebbtide.plans.merge import current_record_order
from ebbtide.sources import feeds


def monday_of(ts: Column) -> Column:
    """The Monday (UTC date) of the week holding ``ts``."""
    return utc_monday(ts)


WEEKLY_FEED_VOLUME_SQL = """
SELECT 'feed_a' AS source, date_trunc('week', extracted_at)::DATE AS week_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT CustomerID)::BIGINT AS n_keys,
       (count(*) FILTER (WHERE updated_at < extracted_at - INTERVAL 7 DAY))::BIGINT AS n_late
FROM feed_a_extract GROUP BY ALL
UNION ALL
SELECT 'feed_b', date_trunc('week', loaded_at)::DATE, count(*), count(DISTINCT CustomerID),
       count(*) FILTER (WHERE updated_at < loaded_at - INTERVAL 7 DAY)
FROM feed_b_query_rows GROUP BY ALL
"""


def _volume(df: DataFrame, source: str, ts: str) -> DataFrame:
    late = F.col("updated_at") < F.col(ts) - F.expr("INTERVAL 7 DAYS")
    return df.groupBy(F.lit(source).alias("source"), monday_of(F.col(ts)).alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("CustomerID").cast("bigint").alias("n_keys"),
        F.count_if(late).cast("bigint").alias("n_late"))


def weekly_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and late rows per feed and extraction week."""
    a = feeds.read_feed_a(spark, data_dir).select("CustomerID", "extracted_at", "updated_at")
    b = feeds.read_feed_b(spark, data_dir).select("CustomerID", "loaded_at", "updated_at")
    return _volume(a, P.FEED_A, "extracted_at").unionByName(_volume(b, P.FEED_B, "loaded_at"))


FEED_OVERLAP_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT CustomerID FROM feed_a_extract WHERE CustomerID IS NOT NULL AND length(CustomerID) <= 10),
b AS (SELECT DISTINCT CustomerID FROM feed_b_query_rows WHERE CustomerID IS NOT NULL AND length(CustomerID) <= 10)
SELECT (SELECT count(*) FROM a WHERE CustomerID NOT IN (SELECT CustomerID FROM b))::BIGINT AS only_a,
       (SELECT count(*) FROM b WHERE CustomerID NOT IN (SELECT CustomerID FROM a))::BIGINT AS only_b,
       (SELECT count(*) FROM a JOIN b USING (CustomerID))::BIGINT AS both
"""


def feed_overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid keys only in feed A, only in feed B, or in both.

    One grouping by key over both feeds' keys (combined map-side), instead of
    a full outer join.
    """
    a, b = feeds.conformed_feeds(spark, data_dir)
    keys = (a.select(P.KEY, F.lit(1).alias("in_a"), F.lit(0).alias("in_b"))
            .unionByName(b.select(P.KEY, F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))))
    per_key = keys.groupBy(P.KEY).agg(F.max("in_a").alias("a"), F.max("in_b").alias("b"))
    return per_key.agg(
        F.count_if((F.col("a") == 1) & (F.col("b") == 0)).cast("bigint").alias("only_a"),
        F.count_if((F.col("a") == 0) & (F.col("b") == 1)).cast("bigint").alias("only_b"),
        F.count_if((F.col("a") == 1) & (F.col("b") == 1)).cast("bigint").alias("both"))


TOP_KEYS_BY_ROWS_SQL = """
WITH c AS (SELECT CustomerID, count(*) AS n_rows FROM feed_a_extract WHERE CustomerID IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS total FROM feed_a_extract)
SELECT row_number() OVER (ORDER BY n_rows DESC, CustomerID COLLATE "C")::INTEGER AS rank,
       CustomerID AS customer_id, n_rows::BIGINT AS n_rows, n_rows::DOUBLE / total AS share
FROM c, t QUALIFY rank <= 10
"""


def top_keys_by_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k keys of feed A with the most rows, and their share of all rows."""
    raw = feeds.read_feed_a(spark, data_dir).select("CustomerID")
    # All rows, NULL keys included; a row count reads only Parquet footers.
    total = raw.count()
    counts = raw.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("n_rows"))
    top = (counts
           .orderBy(F.col("n_rows").desc(), F.col("CustomerID")).limit(k))
    # ``top`` has at most k rows, so this window is over k rows.
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("CustomerID")))
    return top.select(rank.cast("int").alias("rank"), F.col("CustomerID").alias("customer_id"),
                      F.col("n_rows").cast("bigint"),
                      (F.col("n_rows") / F.lit(total) if total else F.lit(None))
                      .cast("double").alias("share"))


def current_rows(df: DataFrame) -> DataFrame:
    """Each key's current row within one feed (latest updated_at, then extracted_at)."""
    return pick_per_key(df, [P.KEY], current_record_order())


FEED_DISAGREEMENTS_SQL = f"""
WITH a AS (SELECT CustomerID, TRY_CAST(CASE WHEN regexp_full_match(trim(Age, ' '), '[+-]?[0-9]+(\\.0+)?') THEN regexp_extract(trim(Age, ' '), '^[+-]?[0-9]+') END AS INTEGER) AS Age,
                  Gender, TRY_CAST(CASE WHEN regexp_full_match(trim(TenureInMonths, ' '), '[+-]?[0-9]+(\\.0+)?') THEN regexp_extract(trim(TenureInMonths, ' '), '^[+-]?[0-9]+') END AS INTEGER) AS Tenure,
                  TRY_CAST(CASE WHEN regexp_full_match(trim(MonthlyCharge, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN trim(MonthlyCharge, ' ') END AS DOUBLE) AS MonthlyCharges,
                  TRY_CAST(CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN trim(TotalCharges, ' ') END AS DOUBLE) AS TotalCharges,
                  Contract AS ContractType, PaymentMethod, extracted_at, updated_at
           FROM feed_a_extract WHERE CustomerID IS NOT NULL AND length(CustomerID) <= 10
           QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY updated_at DESC NULLS LAST, extracted_at DESC, {RECORD_TIEBREAK_SQL}) = 1),
b AS (SELECT CustomerID, Age, Gender, TenureInMonths AS Tenure,
             CASE WHEN isnan(MonthlyCharge) THEN NULL ELSE MonthlyCharge END AS MonthlyCharges,
             CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END AS TotalCharges,
             Contract AS ContractType, PaymentMethod
      FROM feed_b_query_rows WHERE CustomerID IS NOT NULL AND length(CustomerID) <= 10
      QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY updated_at DESC NULLS LAST, loaded_at DESC, {RECORD_TIEBREAK_SQL}) = 1),
j AS (SELECT * FROM a JOIN b USING (CustomerID))
SELECT 'Age' AS "column", count(*)::BIGINT AS n_both, (count(*) FILTER (WHERE a.Age IS DISTINCT FROM b.Age))::BIGINT AS n_differ FROM a JOIN b USING (CustomerID)
UNION ALL SELECT 'Gender', count(*), count(*) FILTER (WHERE a.Gender IS DISTINCT FROM b.Gender) FROM a JOIN b USING (CustomerID)
UNION ALL SELECT 'Tenure', count(*), count(*) FILTER (WHERE a.Tenure IS DISTINCT FROM b.Tenure) FROM a JOIN b USING (CustomerID)
UNION ALL SELECT 'MonthlyCharges', count(*), count(*) FILTER (WHERE a.MonthlyCharges IS DISTINCT FROM b.MonthlyCharges) FROM a JOIN b USING (CustomerID)
UNION ALL SELECT 'TotalCharges', count(*), count(*) FILTER (WHERE a.TotalCharges IS DISTINCT FROM b.TotalCharges) FROM a JOIN b USING (CustomerID)
UNION ALL SELECT 'ContractType', count(*), count(*) FILTER (WHERE a.ContractType IS DISTINCT FROM b.ContractType) FROM a JOIN b USING (CustomerID)
UNION ALL SELECT 'PaymentMethod', count(*), count(*) FILTER (WHERE a.PaymentMethod IS DISTINCT FROM b.PaymentMethod) FROM a JOIN b USING (CustomerID)
"""


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, how often the two feeds' current values disagree for shared keys.

    Both sides are one row per key after the pick, so the join is one-to-one.
    """
    a, b = feeds.conformed_feeds(spark, data_dir)
    fields = [c for c in P.RECORD_COLUMNS if c != P.KEY]
    ca = current_rows(a).select(P.KEY, *[F.col(c).alias(f"a_{c}") for c in fields])
    cb = current_rows(b).select(P.KEY, *[F.col(c).alias(f"b_{c}") for c in fields])
    both = ca.join(cb, P.KEY)
    agg = both.agg(F.count(F.lit(1)).alias("_n"), *[
        F.count_if(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias(f"_d{i}")
        for i, c in enumerate(fields)])
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col("_n").cast("bigint").alias("n_both"),
                             F.col(f"_d{i}").cast("bigint").alias("n_differ"))
                    for i, c in enumerate(fields)])
    return agg.select(F.inline(arr))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of each column of raw feed A."""
    return profile.column_profile(feeds.load_table(spark, data_dir, "feed_a_extract"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL values in every column of feed A."""
    return profile.distinct_counts(feeds.load_table(spark, data_dir, "feed_a_extract"))


DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'Gender' AS "column", Gender AS value FROM feed_b_query_rows
UNION SELECT DISTINCT 'Contract', Contract FROM feed_b_query_rows
UNION SELECT DISTINCT 'PaymentMethod', PaymentMethod FROM feed_b_query_rows
UNION SELECT DISTINCT 'InternetType', InternetType FROM feed_b_query_rows
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (NULL included) of feed B's category columns."""
    return profile.distinct_values(feeds.read_feed_b(spark, data_dir),
                                   ["Gender", "Contract", "PaymentMethod", "InternetType"])


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM feed_b_query_rows"


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed B without exact duplicate rows (NULL equals NULL, NaN equals NaN)."""
    return distinct_rows(feeds.read_feed_b(spark, data_dir))


_FEED_A_COLUMNS = [f.name for f in feeds.FEED_A_SCHEMA.fields]

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT \"{c}\")::BIGINT AS n_distinct FROM feed_a_extract"
    for c in _FEED_A_COLUMNS)

# DuckDB type names as Spark SQL names, for the columns the extract holds.
_SPARK_TYPE_SQL = """CASE data_type WHEN 'VARCHAR' THEN 'string'
  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
  WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
  WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END"""

COLUMN_PROFILE_SQL = f"""
WITH c AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS name, count(\"{c}\") AS non_null FROM feed_a_extract" for c in _FEED_A_COLUMNS)}),
i AS (SELECT ordinal_position AS position, column_name AS name, {_SPARK_TYPE_SQL} AS type
      FROM information_schema.columns WHERE table_name = 'feed_a_extract')
SELECT i.position::INTEGER AS position, i.name, i.type, c.non_null::BIGINT AS non_null,
       (SELECT count(*) FROM feed_a_extract)::BIGINT AS n_rows
FROM i JOIN c USING (name)
"""
