"""Identity-map jobs: the first-seen snapshot of signed-in user and cookie
pairs, its incremental day-by-day form, and cookies shared between users."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.operators.identity import (
    DEFAULT_START,
    PAIR_KEYS,
    first_seen,
    kept_identity_rows,
    stamp_run,
)
from adtrail.session import new_work_path
from adtrail.sources.change_log import ChangeLogTable
from adtrail.sources.tables import read_catalog_table, read_partitioned, table_path, write_snapshot

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("machine_cookie", T.StringType()),
        T.StructField("machine_cookie_int", T.LongType()),
        T.StructField("first_seen", T.DateType()),
        T.StructField("date_", T.DateType()),
        T.StructField("hour", T.StringType()),
    ]
)
MAP_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields[:4])


def run_time() -> dt.datetime:
    """The current time in UTC, without zone, as the run's stamp."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def identity_snapshot(events: DataFrame, as_of: dt.datetime, start: dt.date = DEFAULT_START) -> DataFrame:
    """Every signed-in (user, cookie, numeric cookie) seen from ``start`` to the day of ``as_of``,
    with its first day, stamped with the run's day and hour."""
    pairs = first_seen(kept_identity_rows(events, start, as_of.date()))
    return stamp_run(pairs, as_of).select(*SNAPSHOT_SCHEMA.fieldNames())


def write_identity_snapshot(spark: SparkSession, table: str, target: str, as_of: dt.datetime,
                            start: dt.date = DEFAULT_START, range_partitions: int | None = None) -> None:
    """Read page events from the catalog table ``table`` and replace ``target`` with the new snapshot.

    The write is a static overwrite: earlier snapshots (other date_/hour
    partitions) are removed.  ``range_partitions`` clusters the output by
    user and cookie ranges, after aggregation, for readers that seek by user.
    """
    snap = identity_snapshot(read_catalog_table(spark, table), as_of, start)
    if range_partitions:
        snap = snap.repartitionByRange(range_partitions, "user_id", "machine_cookie")
    write_snapshot(snap, target, ["date_", "hour"], rebalance=not range_partitions)


def read_identity_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The snapshot table with declared types (hour keeps its two-digit text)."""
    return read_partitioned(spark, target, SNAPSHOT_SCHEMA)


def _register_events(spark: SparkSession, tables_dir: str) -> str:
    """Register the folder's page events under a catalog name of this run and return the name."""
    name = f"page_events_{uuid.uuid4().hex}"
    spark.read.parquet(table_path(tables_dir, "page_events")).createOrReplaceTempView(name)
    return name


def identity_map(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Snapshot of signed-in user-cookie pairs with their first day, stamped with the run time."""
    table = _register_events(spark, tables_dir)
    target = new_work_path(spark, "identity_map")
    write_identity_snapshot(spark, table, target, as_of or run_time())
    return read_identity_snapshot(spark, target)


def identity_map_snapshot_replace(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Run the snapshot at an earlier time, then twice at the later one, into one target.

    The target then holds only the newest snapshot, and the repeated run changes nothing.
    """
    table = _register_events(spark, tables_dir)
    target = new_work_path(spark, "identity_map_replace")
    later = as_of or run_time()
    earlier = later - dt.timedelta(days=1, hours=1)
    for t in (earlier, later, later):
        write_identity_snapshot(spark, table, target, t)
    return read_identity_snapshot(spark, target)


def merge_days(table: ChangeLogTable, events: DataFrame, days: Iterable[dt.date], start: dt.date = DEFAULT_START) -> int:
    """Merge the page events of each of ``days`` into a first-seen map; returns how many of them were not merged before.

    The events are read once, to lay out the pairs of each day, and then every
    day is an upsert of its own.  Merged days are recorded and skipped later, so
    merging a day twice or resuming after a stop changes nothing.
    """
    known = table.notes()
    pending = sorted({day for day in days if str(day) not in known})
    if pending:
        pairs = kept_identity_rows(events, start).where(F.col("date_").isin(pending)).distinct()
        table.upsert_each(pairs.withColumn("first_seen", F.col("date_")), F.col("date_"), pending)
    return len(pending)


def identity_table(spark: SparkSession, path: str, compact_after: int = 30) -> ChangeLogTable:
    """The first-seen map at ``path``, kept current by upserts: a pair keeps the earliest day it was seen."""
    return ChangeLogTable(spark, path, MAP_SCHEMA, PAIR_KEYS, least=["first_seen"], compact_after=compact_after)


def identity_map_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the first-seen map current by merging each day of page events into a keyed table.

    The newest day is merged apart, as it would be each night.
    """
    events = spark.read.parquet(table_path(tables_dir, "page_events"))
    days = [r[0] for r in events.where("date_ IS NOT NULL").select("date_").distinct().orderBy("date_").collect()]
    table = identity_table(spark, new_work_path(spark, "identity_map_incremental"))
    merge_days(table, events, days[:-1])
    merge_days(table, events, days[-1:])
    return table.read()


def shared_cookies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cookies tied to two or more signed-in users, with the number of users and the first day seen."""
    events = spark.read.parquet(table_path(tables_dir, "page_events"))
    pairs = first_seen(kept_identity_rows(events))
    return (
        pairs.groupBy("machine_cookie")
        .agg(F.count_distinct("user_id").alias("users"), F.min("first_seen").alias("first_seen"))
        .where(F.col("users") >= 2)
    )



# Reference SQL (DuckDB): the first-seen map over all days, and the cookies it shares.
FIRST_SEEN_PAIRS_SQL = """
SELECT user_id, machine_cookie, machine_cookie_int, min(date_) AS first_seen
FROM page_events
WHERE category IN ('page_view', 'page_event') AND to_copy = 1 AND date_ >= DATE '2021-01-01'
  AND user_id > 0 AND machine_cookie IS NOT NULL AND machine_cookie_int IS NOT NULL
GROUP BY user_id, machine_cookie, machine_cookie_int
"""

SHARED_COOKIES_SQL = f"""
WITH pairs AS ({FIRST_SEEN_PAIRS_SQL})
SELECT machine_cookie, count(DISTINCT user_id) AS users, min(first_seen) AS first_seen
FROM pairs GROUP BY machine_cookie HAVING count(DISTINCT user_id) >= 2
"""
