"""A stored table with one key column, updated without rewriting all of it.

Rows are dealt over parts by a hash of their key, so an update rewrites only the
parts of the keys it touches. Each part has two slots: the new rows go to the slot
that is not in use, then one line in the table's index switches the part over.
Readers see a part either before or after an update, a job that stops in between
leaves the old rows in place, and no more than one old copy of a part is kept.
One job at a time may update a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "key_part"
SLOT = "slot"
INDEX = f"edition long, {PART} int, {SLOT} int"
#: Parts of a table unless told otherwise. A part should fit a few tasks.
PARTS = 16


class KeyedTable:
    """Rows under ``path`` with the columns of ``schema``, dealt over ``parts`` by ``key``.

    ``parts`` must stay the same for the life of a table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, parts: int = PARTS):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self.parts = parts

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of ``rows`` belong to."""
        return [r[0] for r in rows.select(self.part()).distinct().collect()]  # ``parts`` numbers at most

    def _index(self) -> dict[int, tuple[int, int | None]]:
        """Edition and slot in use of every part written so far; slot None holds no rows."""
        try:
            lines = self.spark.read.schema(INDEX).parquet(f"{self.path}/index")
        except AnalysisException:
            return {}
        newest = lines.groupBy(PART).agg(F.max(F.struct("edition", SLOT)).alias("last"))
        return {r[PART]: tuple(r["last"]) for r in newest.collect()}

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some parts; only their folders are scanned."""
        wanted = None if parts is None else set(parts)
        in_slot: dict[int, list[int]] = {}
        for part, (_, slot) in self._index().items():
            if slot is not None and (wanted is None or part in wanted):
                in_slot.setdefault(slot, []).append(part)
        if not in_slot:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema, T.StructField(PART, T.IntegerType()), T.StructField(SLOT, T.IntegerType())])
        used = reduce(or_, [(F.col(SLOT) == slot) & F.col(PART).isin(of) for slot, of in in_slot.items()])
        return self.spark.read.schema(stored).parquet(f"{self.path}/rows").where(used).select(*self.schema.names)

    def replace(self, rows: DataFrame, parts: Iterable[int]) -> int:
        """Make ``rows`` the whole content of ``parts``; returns how many there are.

        ``rows`` may be derived from the table itself.
        """
        parts = sorted(set(parts))
        if not parts:
            return 0
        index = self._index()
        edition = 1 + max((e for e, _ in index.values()), default=0)
        free = [1 if index.get(part, (0, None))[1] == 0 else 0 for part in range(self.parts)]
        dealt = (rows.select(*self.schema.names, self.part().alias(PART))
                 .withColumn(SLOT, F.element_at(F.array(*map(F.lit, free)), F.col(PART) + 1))
                 .hint("rebalance", PART).persist(StorageLevel.MEMORY_AND_DISK))  # counted and written
        try:
            filled = dict(dealt.groupBy(PART).count().collect())  # one row per part
            (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PART, SLOT).parquet(f"{self.path}/rows"))
        finally:
            dealt.unpersist()
        lines = [(edition, part, free[part] if part in filled else None) for part in parts]
        self._switch(self.spark.createDataFrame(lines, INDEX))
        return sum(filled.values())

    def _switch(self, lines: DataFrame) -> None:
        """Bring new slots into use; a single file, so all of them at once."""
        lines.coalesce(1).write.parquet(f"{self.path}/index/line={uuid4().hex}")
