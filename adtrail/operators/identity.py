"""Identity-map building blocks: which page events identify a signed-in user
with a cookie, and the first day each (user, cookie) pair was seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.strings import pad_int

# Event categories that count as page traffic for identity purposes (exact text).
IDENTITY_CATEGORIES = ("page_view", "page_event")
# Earliest partition day the identity map reads.
DEFAULT_START = dt.date(2021, 1, 1)

PAIR_KEYS = ("user_id", "machine_cookie", "machine_cookie_int")


def event_window(start: dt.date | None = DEFAULT_START, end: dt.date | None = None,
                 categories=IDENTITY_CATEGORIES) -> Column:
    """Rows of the listed categories marked for copying, filed between ``start`` and ``end`` inclusive."""
    cond = F.col("category").isin(*categories) & (F.col("to_copy") == 1)
    if start is not None:
        cond = cond & (F.col("date_") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date_") <= F.lit(end))
    return cond


def identified() -> Column:
    """Signed-in rows carrying both cookie columns (an empty or blank cookie still counts)."""
    return (F.col("user_id") > 0) & F.col("machine_cookie").isNotNull() & F.col("machine_cookie_int").isNotNull()


def kept_identity_rows(events: DataFrame, start: dt.date | None = DEFAULT_START, end: dt.date | None = None) -> DataFrame:
    """Filter and prune page events to the columns the identity map needs.

    Both predicates are plain column comparisons, so they reach the Parquet
    scan as pushed filters and only four columns are read.
    """
    return events.where(event_window(start, end) & identified()).select(*PAIR_KEYS, "date_")


def first_seen(rows: DataFrame) -> DataFrame:
    """Least ``date_`` per (user, cookie, numeric cookie).

    A partial aggregate runs before the shuffle, so a user holding a large
    share of events contributes one row per pair and task, not all its events.
    """
    return rows.groupBy(*PAIR_KEYS).agg(F.min("date_").alias("first_seen"))


def stamp_run(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add the run's day as ``date_`` and its hour as two-digit text ``hour``."""
    return df.withColumns({"date_": F.lit(as_of.date()), "hour": pad_int(F.lit(as_of.hour))})
