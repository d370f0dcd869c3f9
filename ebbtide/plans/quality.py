"""Data-quality jobs: the advisory batch report, per-feed scorecards and the
individual checks over the raw inputs.

Findings never stop a job; they are rows written to the findings table or
returned to the caller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.functions.dates import utc_monday
from ebbtide.operators import validate as V
from ebbtide.operators.profile import duplicate_surplus, present
from ebbtide.plans.ingest import CONFORMED_FEED_A_SQL, CONFORMED_FEED_B_SQL
from ebbtide.plans.merge import MERGE_CUSTOMER_BATCH_SQL, merge_customer_batch
from ebbtide.session import fresh_work_dir
from ebbtide.sources import feeds
from ebbtide.sources.tables import TableStore

FEED_RANGES = {"Age": (0, 120), "TenureInMonths": (0, None), "MonthlyCharge": (0, None),
               "TotalCharges": (0, None)}
FEED_ALLOWED = {"Gender": P.ALLOWED_VALUES["Gender"],
                "Contract": P.ALLOWED_VALUES["ContractType"],
                "PaymentMethod": P.ALLOWED_VALUES["PaymentMethod"]}


def validate_batch(batch: DataFrame) -> DataFrame:
    """The advisory report over a merged batch, with the preset rules."""
    return V.validation_report(batch, P.RECORD_COLUMNS, P.NUMERIC_COLUMNS, P.RANGES,
                               P.ALLOWED_VALUES)


def validate_customer_batch(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Merge the feeds, check the batch and write the findings table.

    Checks: expected columns, NULL/NaN counts, surplus duplicate rows, numeric
    types, inclusive ranges and allowed category values (NULL unexpected).
    """
    store = store or TableStore(spark, fresh_work_dir(spark, "validate"))
    batch = merge_customer_batch(spark, data_dir, store)
    store.overwrite(validate_batch(batch), P.T_FINDINGS)
    return store.read(P.T_FINDINGS)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which expected record columns each raw input has (exact names; no scan)."""
    rows = []
    for name in ("feed_a_extract", "feed_b_query_rows", "churn_training_rows"):
        cols = set(feeds.load_table(spark, data_dir, name).columns)
        rows += [(name, c, c in cols) for c in P.RECORD_COLUMNS]
    return spark.createDataFrame(rows, "table_name string, column string, present boolean")


def numeric_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the four numeric feed columns are stored as numbers (from the schema)."""
    rows = []
    for name in ("feed_a_extract", "feed_b_query_rows"):
        schema = feeds.load_table(spark, data_dir, name).schema
        names = set(schema.names)
        rows += [(name, c, c in names and V.is_numeric_type(schema[c].dataType))
                 for c in P.FEED_NUMERIC_COLUMNS]
    return spark.createDataFrame(rows, "table_name string, column string, is_numeric boolean")


DUPLICATE_ROW_SURPLUS_SQL = """
SELECT 'feed_a_extract' AS table_name, (SELECT count(*) FROM feed_a_extract)::BIGINT AS n_rows,
       ((SELECT count(*) FROM feed_a_extract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_a_extract)))::BIGINT AS surplus
UNION ALL
SELECT 'feed_b_query_rows', (SELECT count(*) FROM feed_b_query_rows),
       (SELECT count(*) FROM feed_b_query_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_b_query_rows))
UNION ALL
SELECT 'churn_training_rows', (SELECT count(*) FROM churn_training_rows),
       (SELECT count(*) FROM churn_training_rows) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_line) FROM churn_training_rows))
"""


def duplicate_row_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each raw customer table."""
    parts = []
    for name, drop in (("feed_a_extract", ()), ("feed_b_query_rows", ()),
                       ("churn_training_rows", ("source_line",))):
        df = feeds.load_table(spark, data_dir, name)
        cols = [c for c in df.columns if c not in drop]
        parts.append(duplicate_surplus(df, cols).select(F.lit(name).alias("table_name"),
                                                        "n_rows", "surplus"))
    return reduce(DataFrame.unionByName, parts)


def _range_rows(df: DataFrame, table: str, ranges: dict) -> DataFrame:
    exprs, names = [], []
    for c, (lo, hi) in ranges.items():
        bad = V.out_of_range(F.col(c), lo, hi)
        v = F.when(bad, F.col(c).cast("double"))
        exprs += [F.count_if(bad).alias(f"_n{len(names)}"), F.min(v).alias(f"_lo{len(names)}"),
                  F.max(v).alias(f"_hi{len(names)}")]
        names.append(c)
    arr = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column"),
                             F.col(f"_n{i}").cast("bigint").alias("n_bad"),
                             F.col(f"_lo{i}").alias("min_bad"), F.col(f"_hi{i}").alias("max_bad"))
                    for i, c in enumerate(names)])
    return df.agg(*exprs).select(F.inline(arr))


RANGE_VIOLATIONS_SQL = """
WITH r AS (
  SELECT 'feed_b_query_rows' AS table_name, 'Age' AS "column", Age::DOUBLE AS v, (Age < 0 OR Age > 120) AS bad FROM feed_b_query_rows
  UNION ALL SELECT 'feed_b_query_rows', 'TenureInMonths', TenureInMonths, TenureInMonths < 0 FROM feed_b_query_rows
  UNION ALL SELECT 'feed_b_query_rows', 'MonthlyCharge', MonthlyCharge, NOT isnan(MonthlyCharge) AND MonthlyCharge < 0 FROM feed_b_query_rows
  UNION ALL SELECT 'feed_b_query_rows', 'TotalCharges', TotalCharges, NOT isnan(TotalCharges) AND TotalCharges < 0 FROM feed_b_query_rows
  UNION ALL SELECT 'churn_training_rows', 'Age', Age, (Age < 0 OR Age > 120) FROM churn_training_rows
  UNION ALL SELECT 'churn_training_rows', 'Tenure', Tenure, Tenure < 0 FROM churn_training_rows
  UNION ALL SELECT 'churn_training_rows', 'MonthlyCharges', MonthlyCharges, NOT isnan(MonthlyCharges) AND MonthlyCharges < 0 FROM churn_training_rows
  UNION ALL SELECT 'churn_training_rows', 'TotalCharges', TotalCharges, NOT isnan(TotalCharges) AND TotalCharges < 0 FROM churn_training_rows)
SELECT table_name, "column", (count(*) FILTER (WHERE bad))::BIGINT AS n_bad,
       min(v) FILTER (WHERE bad) AS min_bad, max(v) FILTER (WHERE bad) AS max_bad
FROM r GROUP BY ALL
"""


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the inclusive ranges in feed B and the training extract."""
    b = _range_rows(feeds.load_table(spark, data_dir, "feed_b_query_rows"),
                    "feed_b_query_rows", FEED_RANGES)
    t = _range_rows(feeds.load_table(spark, data_dir, "churn_training_rows"),
                    "churn_training_rows", P.RANGES)
    return b.unionByName(t)


UNEXPECTED_CATEGORY_VALUES_SQL = """
SELECT "column", value, count(*)::BIGINT AS n FROM (
  SELECT 'Gender' AS "column", Gender AS value FROM feed_a_extract WHERE Gender IS NULL OR Gender NOT IN ('M', 'F')
  UNION ALL SELECT 'Contract', Contract FROM feed_a_extract
    WHERE Contract IS NULL OR Contract NOT IN ('Month-to-Month', 'One Year', 'Two Year')
  UNION ALL SELECT 'PaymentMethod', PaymentMethod FROM feed_a_extract
    WHERE PaymentMethod IS NULL OR PaymentMethod NOT IN ('Electronic Check', 'Mailed Check', 'Bank Transfer', 'Credit Card')
) GROUP BY ALL
"""


def unexpected_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of feed A outside the allowed lists, with counts (NULL included)."""
    raw = feeds.read_feed_a(spark, data_dir)
    cand = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                              V.unexpected(F.col(c), allowed).alias("bad"))
                     for c, allowed in FEED_ALLOWED.items()])
    long = raw.select(F.inline(cand)).where("bad")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


TABLE_CONTRACT_VIOLATIONS_SQL = """
WITH a AS (SELECT CustomerID, Gender, Contract AS ContractType, PaymentMethod FROM feed_a_extract)
SELECT 'not_null' AS "constraint", 'CustomerID' AS "column", (count(*) FILTER (WHERE CustomerID IS NULL))::BIGINT AS n_violations FROM a
UNION ALL SELECT 'max_length', 'CustomerID', count(*) FILTER (WHERE length(CustomerID) > 10) FROM a
UNION ALL SELECT 'max_length', 'Gender', count(*) FILTER (WHERE length(Gender) > 10) FROM a
UNION ALL SELECT 'max_length', 'ContractType', count(*) FILTER (WHERE length(ContractType) > 20) FROM a
UNION ALL SELECT 'max_length', 'PaymentMethod', count(*) FILTER (WHERE length(PaymentMethod) > 50) FROM a
UNION ALL SELECT 'primary_key', 'CustomerID', count(*) FROM (
  SELECT CustomerID FROM a WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(*) > 1)
"""


def table_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of conformed feed A breaking the staging table's declarations."""
    conformed = feeds.conform_feed_a(feeds.read_feed_a(spark, data_dir))
    return V.contract_violations(conformed, not_null=[P.KEY], max_lengths=P.MAX_LENGTHS,
                                 primary_key=P.KEY)


def _scorecard(conformed: DataFrame, source: str) -> DataFrame:
    """Row counts per measure, from one grouping on the whole record.

    Every flag is a function of the record columns, so grouping on the record
    (map-side combined) gives both the flagged counts and the number of
    distinct records, whose difference from the row count is the surplus.
    """
    others = [c for c in P.RECORD_COLUMNS if c != P.KEY]
    any_missing = reduce(lambda a, b: a | b, [present(c, conformed).isNull() for c in others])
    any_range = reduce(lambda a, b: a | b,
                       [V.out_of_range(F.col(c), lo, hi) for c, (lo, hi) in P.RANGES.items()])
    any_unexpected = reduce(lambda a, b: a | b,
                            [V.unexpected(F.col(c), v) for c, v in P.ALLOWED_VALUES.items()])
    per_record = conformed.groupBy(*P.RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    flagged = per_record.select(
        "k", feeds.key_problem(F.col(P.KEY)).isNotNull().alias("bad_key"),
        any_missing.alias("any_missing"), any_range.alias("out_of_range"),
        any_unexpected.alias("unexpected"))
    return flagged.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_rows"),
        *[F.coalesce(F.sum(F.when(F.col(c), F.col("k"))), F.lit(0)).cast("bigint").alias(c)
          for c in ("bad_key", "any_missing", "out_of_range", "unexpected")],
        (F.coalesce(F.sum("k"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus"))


def validation_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scorecard per feed, before quarantine."""
    a = feeds.conform_feed_a(feeds.read_feed_a(spark, data_dir))
    b = feeds.conform_feed_b(feeds.read_feed_b(spark, data_dir))
    return _scorecard(a, P.FEED_A).unionByName(_scorecard(b, P.FEED_B))


_TABLES_SQL = "VALUES ('feed_a_extract'), ('feed_b_query_rows'), ('churn_training_rows')"

REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH t(table_name) AS ({_TABLES_SQL}),
e("column") AS (VALUES {", ".join(f"('{c}')" for c in P.RECORD_COLUMNS)})
SELECT t.table_name, e."column",
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = t.table_name AND c.column_name = e."column") AS present
FROM t, e
"""

NUMERIC_TYPE_CHECK_SQL = f"""
WITH t(table_name) AS (VALUES ('feed_a_extract'), ('feed_b_query_rows')),
e("column") AS (VALUES {", ".join(f"('{c}')" for c in P.FEED_NUMERIC_COLUMNS)})
SELECT t.table_name, e."column",
       coalesce((SELECT c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT',
                                        'FLOAT', 'DOUBLE', 'BOOLEAN') OR c.data_type LIKE 'DECIMAL%'
                 FROM information_schema.columns c
                 WHERE c.table_name = t.table_name AND c.column_name = e."column"), false) AS is_numeric
FROM t, e
"""


def _scorecard_sql(source: str, conformed_sql: str) -> str:
    others = [c for c in P.RECORD_COLUMNS if c != P.KEY]
    record = ", ".join(P.RECORD_COLUMNS)
    missing = " OR ".join(f"{c} IS NULL" for c in others)
    ranges = " OR ".join(
        "(" + " OR ".join(x for x in (f"{c} < {lo}" if lo is not None else "",
                                      f"{c} > {hi}" if hi is not None else "") if x) + ")"
        for c, (lo, hi) in P.RANGES.items())
    unexpected = " OR ".join(
        f"{c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)})"
        for c, vals in P.ALLOWED_VALUES.items())
    return f"""
SELECT '{source}' AS source, count(*)::BIGINT AS n_rows,
       (count(*) FILTER (WHERE CustomerID IS NULL OR length(CustomerID) > 10))::BIGINT AS bad_key,
       (count(*) FILTER (WHERE {missing}))::BIGINT AS any_missing,
       (count(*) FILTER (WHERE coalesce({ranges}, false)))::BIGINT AS out_of_range,
       (count(*) FILTER (WHERE {unexpected}))::BIGINT AS unexpected,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {record} FROM ({conformed_sql}))))::BIGINT AS surplus
FROM ({conformed_sql})"""


VALIDATION_BY_SOURCE_SQL = (_scorecard_sql(P.FEED_A, CONFORMED_FEED_A_SQL) + "\nUNION ALL\n"
                            + _scorecard_sql(P.FEED_B, CONFORMED_FEED_B_SQL))


def _findings_sql() -> str:
    b = "b"
    parts = [f"SELECT 'columns' AS \"check\", '{c}' AS \"column\", 0 AS n_bad, [] AS sample"
             for c in P.RECORD_COLUMNS]
    parts += [f"SELECT 'numeric_type', '{c}', 0, []" for c in P.NUMERIC_COLUMNS]
    for c in P.RECORD_COLUMNS + ["source"]:
        parts.append(f"SELECT 'nulls', '{c}', count(*) FILTER (WHERE {c} IS NULL), [] FROM {b}")
    parts.append("SELECT 'duplicate_rows', '*', (SELECT count(*) FROM b) - "
                 "(SELECT count(*) FROM (SELECT DISTINCT * FROM b)), []")
    for c, (lo, hi) in P.RANGES.items():
        cond = " OR ".join(x for x in (f"{c} < {lo}" if lo is not None else "",
                                       f"{c} > {hi}" if hi is not None else "") if x)
        parts.append(
            f"SELECT 'range', '{c}', count(*) FILTER (WHERE {cond}), "
            f"(SELECT coalesce(list(v::VARCHAR ORDER BY v), []) FROM (SELECT DISTINCT {c} AS v FROM {b} "
            f"WHERE {cond} ORDER BY v LIMIT 5)) FROM {b}")
    for c, vals in P.ALLOWED_VALUES.items():
        cond = f"{c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)})"
        parts.append(
            f"SELECT 'allowed_values', '{c}', count(*) FILTER (WHERE {cond}), "
            f"(SELECT coalesce(list(v ORDER BY v COLLATE \"C\"), []) FROM (SELECT DISTINCT {c} AS v FROM {b} "
            f"WHERE {c} IS NOT NULL AND ({cond}) ORDER BY v COLLATE \"C\" LIMIT 5)) FROM {b}")
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH b AS ({MERGE_CUSTOMER_BATCH_SQL}),
f AS ({body})
SELECT "check", "column", n_bad = 0 AS passed, n_bad::BIGINT AS n_bad, sample::VARCHAR[] AS sample FROM f
"""


VALIDATE_CUSTOMER_BATCH_SQL = _findings_sql()


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each feed's ingest sets aside, by reason and extraction week.

    One row per source, reason (``null_key`` or ``key_too_long``) and week:
    the number of rows and of distinct non-NULL keys.
    """
    a = feeds.quarantined_rows(feeds.conform_feed_a(feeds.read_feed_a(spark, data_dir)))
    b = feeds.quarantined_rows(feeds.conform_feed_b(feeds.read_feed_b(spark, data_dir)))
    both = (a.select(F.lit(P.FEED_A).alias("source"), feeds.REASON, P.KEY, "extracted_at")
            .unionByName(b.select(F.lit(P.FEED_B).alias("source"), feeds.REASON, P.KEY,
                                  "extracted_at")))
    return both.groupBy("source", F.col(feeds.REASON).alias("reason"),
                        utc_monday(F.col("extracted_at")).alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(P.KEY).cast("bigint").alias("n_keys"))


QUARANTINE_SUMMARY_SQL = """
SELECT 'feed_a' AS source, CASE WHEN CustomerID IS NULL THEN 'null_key' ELSE 'key_too_long' END AS reason,
       date_trunc('week', extracted_at)::DATE AS week_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT CustomerID)::BIGINT AS n_keys
FROM feed_a_extract WHERE CustomerID IS NULL OR length(CustomerID) > 10 GROUP BY ALL
UNION ALL
SELECT 'feed_b', CASE WHEN CustomerID IS NULL THEN 'null_key' ELSE 'key_too_long' END,
       date_trunc('week', loaded_at)::DATE, count(*), count(DISTINCT CustomerID)
FROM feed_b_query_rows WHERE CustomerID IS NULL OR length(CustomerID) > 10 GROUP BY ALL
"""
