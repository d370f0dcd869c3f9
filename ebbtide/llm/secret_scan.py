"""Find secrets in every version of every document, scanning each text only once.

Texts are known by their content: a blob is a distinct text, addressed by its
SHA-256. A ledger on shared storage remembers which rule versions have read
which blob and what they found. A scan reads only pairs of blob and rule version
that the ledger lacks, adds them, and joins the findings back to all versions
that hold the blob. So copies cost nothing, a new batch costs its new texts, and
a changed rule is read again without the others.

Results for unusual rows: a NULL text counts as empty; empty texts have no
findings; rows repeated whole are each read and get equal results; an empty table
gives an empty result.
Ledger lines written twice, by a repeated or a simultaneous scan, count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.common import read_table, stored
from ebbtide.session import fresh_work_dir

LEDGER = ("blob binary, rules array<string>,"
          " findings array<struct<start: int, end: int, rule: string>>")


@dataclass(frozen=True)
class Rule:
    """A kind of secret: where ``pattern`` matches and ``group`` is long enough.

    Raise ``version`` with every change, so that earlier texts are read again.
    """

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Spans of the matches, in characters."""
        for match in re.finditer(self.pattern, text):
            if len(match[self.group]) >= self.least:
                yield match.span()


#: Assigned passwords and tokens, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([a-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further well-known forms: key files, signed web tokens, logins inside addresses.
RULES = (
    *BASE_RULES,
    Rule("key_file", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[^\s:/@]+:[^\s/@]+@"),
)


def blob_address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All lines of a ledger; none if it does not exist yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER)


def unseen_blobs(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(blob, id, rules): blobs with the rules still to read them, and one version of each.

    ``versions`` holds (id, blob). Only addresses are grouped and joined, not texts.
    """
    names = F.array(*[F.lit(rule.name) for rule in rules])
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    return (versions.groupBy("blob").agg(F.min("id").alias("id"))
            .join(seen, "blob", "left")
            .select("blob", "id", F.when(F.col("seen").isNull(), names)
                    .otherwise(F.array_except(names, "seen")).alias("rules"))
            .where(F.size("rules") > 0))


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger lines for ``blobs`` (blob, text, rules), each read by its own rules."""
    by_name = {rule.name: rule for rule in rules}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("rule", pa.string())]))
        for batch in batches:
            findings = [[(start, end, name) for name in names
                         for start, end in by_name[name].find(text or "")]
                        for text, names in zip(batch.column(1).to_pylist(),
                                               batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(findings, kind)],
                ["blob", "rules", "findings"])

    return blobs.select("blob", "text", "rules").mapInArrow(scanned, LEDGER)


def scan_versions(docs: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bring the ledger up to date with ``docs`` and return what each row holds.

    Returns (id, blob, findings): the row's id, its text's address and an array of
    (kind, start, end) by start, then in the order of ``rules``. Positions count
    characters; ``end`` is exclusive.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        blob_address(F.col(text_column)).alias("blob"))
    versions = stored(texts.select("id", "blob"), "text-versions")
    unseen = unseen_blobs(versions, read_ledger(spark, ledger_path), rules).alias("u")
    fresh = (texts.alias("t")
             .join(unseen, (F.col("t.blob") == F.col("u.blob")) & F.col("t.id").eqNullSafe(F.col("u.id")))
             .select("t.blob", "t.text", "u.rules"))
    scan_blobs(fresh, rules).write.mode("append").parquet(ledger_path)

    names = F.array(*[F.lit(rule.name) for rule in rules])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    ordered = F.array_sort(F.transform("findings", lambda f: F.struct(
        f.start.alias("start"), F.array_position(names, f.rule).cast("int").alias("place"),
        f.end.alias("end"))))
    found = (read_ledger(spark, ledger_path).where(F.size("findings") > 0)
             .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))
             .select("blob", F.transform(
                 F.filter(ordered, lambda f: f.place > 0),
                 lambda f: F.struct(F.element_at(kinds, f.place).alias("kind"),
                                    f.start.alias("start"), f.end.alias("end"))).alias("findings")))
    # Stored, so that a text with very many copies can be split over tasks.
    found = stored(found, "secret-findings")
    return versions.join(found, "blob", "left").select(
        "id", "blob", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType))
        .alias("findings"))


def _of_kinds(findings: Column, kinds: Sequence[str]) -> Column:
    return F.filter(findings, lambda f: f.kind.isin(list(kinds)))


def _as_text(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Count and place the secrets of every document.

    Give ``ledger_path`` to scan only what an earlier run has not; without it the
    job starts a ledger of its own.
    """
    found = scan_versions(read_table(spark, data_dir, "documents"),
                          ledger_path or fresh_work_dir(spark, "secret-ledger"))
    findings = F.col("findings")
    base = _of_kinds(findings, [rule.kind for rule in BASE_RULES])
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(_of_kinds(findings, [rule.kind])).cast("long").alias(f"n_{rule.kind}")
          for rule in BASE_RULES],
        F.sha2(_as_text(base).cast("binary"), 256).alias("base_sha256"),
        _as_text(findings).alias("spans"))
