"""Keyed Parquet tables kept as a log of changes.

An upsert writes only the rows that it brings.  Readers take, for each key, the
latest row, or the least value of columns that can only go down.  Every
``compact_after`` upserts the table is written whole once, and readers begin
there.  Each upsert has notes, such as the days or the micro-batch that it is
from; what is noted already is skipped, so replays and restarts change nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "number long, version string, whole boolean, notes array<string>"


class ChangeLogTable:
    """A table at ``path`` with one row for each value of ``keys``, for one writer at a time.

    Columns in ``least`` keep their least value; all others are those of the
    latest upsert.  NULL is a key of its own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], least: Sequence[str] = (),
                 compact_after: int = 30):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.least = list(least)
        self.compact_after = compact_after

    def _log(self) -> list:
        """Finished upserts, in order: a row is added as the last step of each."""
        try:
            return sorted(self.spark.read.schema(_LOG).parquet(f"{self.path}/log").collect(), key=lambda r: r.number)
        except AnalysisException:
            return []

    def notes(self) -> set[str]:
        return {note for r in self._log() for note in r.notes}

    def _changes(self, log: list) -> DataFrame:
        """The latest whole copy and all changes since, each with its ``number``."""
        start = max((k for k, r in enumerate(log) if r.whole), default=0)
        numbered = T.StructType([*self.schema, T.StructField("number", T.LongType())])
        folders = [f"{self.path}/data/{r.version}" for r in log[start:] if r.version]  # a day without rows has none
        return self.spark.read.schema(numbered).parquet(*folders) if folders else self.spark.createDataFrame([], numbered)

    def _merged(self, changes: DataFrame) -> DataFrame:
        others = [c for c in self.schema.fieldNames() if c not in (*self.keys, *self.least)]
        latest = [F.max_by(F.struct(*others), "number").alias("latest")] if others else []
        rows = changes.groupBy(*self.keys).agg(*[F.min(c).alias(c) for c in self.least], *latest)
        return rows.select(*[f"latest.{c}" if c in others else c for c in self.schema.fieldNames()])

    def read(self) -> DataFrame:
        return self._merged(self._changes(self._log()))

    def _record(self, entries: Sequence[tuple[str, bool, list[str]]], first: int) -> None:
        """Add upserts to the log, all at once: (folder, whether it is the whole table, notes), numbered from ``first``."""
        values = [F.struct(F.lit(first + k).cast("long").alias("number"), F.lit(version).alias("version"), F.lit(whole).alias("whole"),
                           F.array(*map(F.lit, notes)).cast("array<string>").alias("notes")) for k, (version, whole, notes) in enumerate(entries)]
        self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*values))).write.mode("append").parquet(f"{self.path}/log")

    def _columns(self) -> list[Column]:
        return [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]

    def _compact(self) -> None:
        log = self._log()
        if len(log) - max((k for k, r in enumerate(log) if r.whole), default=0) > self.compact_after:
            version, number = uuid.uuid4().hex, log[-1].number + 1
            whole = self._merged(self._changes(log)).withColumn("number", F.lit(number).cast("long"))
            whole.write.parquet(f"{self.path}/data/{version}")
            self._record([(version, True, [])], number)

    def upsert(self, rows: DataFrame, note: str) -> bool:
        """Add ``rows``, at most one for each key unless all other columns are ``least``; False if ``note`` is known already."""
        log = self._log()
        if any(note in r.notes for r in log):
            return False
        version, number = uuid.uuid4().hex, (log[-1].number + 1 if log else 0)
        rows.select(*self._columns(), F.lit(number).cast("long").alias("number")).write.parquet(f"{self.path}/data/{version}")
        self._record([(version, False, [note])], number)
        self._compact()
        return True

    def upsert_each(self, rows: DataFrame, days: Column, pending: Sequence[dt.date]) -> None:
        """Add the ``rows`` of each day of ``pending`` as an upsert of its own, with the day as note.

        ``days`` is the day of a row.  All upserts are laid out in one pass over
        ``rows``, however many they are.  Days in the log are for the caller to
        leave out.
        """
        log = self._log()
        version, number = uuid.uuid4().hex, (log[-1].number + 1 if log else 0)
        place = F.array_position(F.array(*map(F.lit, pending)), days) - 1
        laid = rows.select(*self._columns(), (place + number).cast("long").alias("number"), days.cast("string").alias("day")).repartition("day")
        laid.write.partitionBy("day").parquet(f"{self.path}/data/{version}")
        written = {r.day for r in self.spark.read.schema("day string").parquet(f"{self.path}/data/{version}").distinct().collect()}
        entries = [(f"{version}/day={day}" if str(day) in written else "", False, [str(day)]) for day in pending]
        self._record(entries, number)
        self._compact()
