"""Data-quality jobs over order batches and page events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.quality import (
    Constraint,
    MetricsRepository,
    daily_sizes,
    histogram,
    profile,
    rate_of_change,
    suggest_constraints,
    type_counts,
    verify,
)
from adtrail.session import new_work_path
from adtrail.sources.tables import read_table

# Order statuses the order check accepts (exact case).
ORDER_STATUSES = ("CONFIRMED", "PENDING", "DELETED")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_batches")


def dq_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness, estimated distinct count and numeric range of every order-batch column."""
    return profile(_orders(spark, tables_dir))


def dq_profile_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile over every page-event column, in a single pass."""
    return profile(read_table(spark, tables_dir, "page_events"))


def dq_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the values of each order-batch text column look: boolean, fractional, integral, text or missing."""
    return type_counts(_orders(spark, tables_dir))


def dq_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each value of the low-cardinality order-batch columns."""
    return histogram(_orders(spark, tables_dir))


def dq_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraints proposed for each order-batch column from its profile."""
    return suggest_constraints(_orders(spark, tables_dir))


def order_checks(expected_size: int = 5) -> list[Constraint]:
    """The order check suite, in report order."""
    return [
        Constraint("size", expected=expected_size),
        Constraint("complete", "order_id"),
        Constraint("unique", "order_id"),
        Constraint("complete", "productName"),
        Constraint("contained_in", "status", values=ORDER_STATUSES),
        Constraint("non_negative", "amount"),
        Constraint("max", "amount", expected=100.0),
    ]


def dq_verify(spark: SparkSession, tables_dir: str, expected_size: int = 5) -> DataFrame:
    """Each order constraint's metric and status, with the overall status of the check."""
    return verify(_orders(spark, tables_dir), order_checks(expected_size))


def _size_history(spark: SparkSession, df: DataFrame, day_col: str, repo_path: str | None) -> DataFrame:
    repo = MetricsRepository(spark, repo_path or new_work_path(spark, "metrics"))
    repo.save(daily_sizes(df, day_col))
    return repo.history("Size")


def dq_size_history(spark: SparkSession, tables_dir: str, repo_path: str | None = None) -> DataFrame:
    """Save each daily order batch's size to the metrics repository and read the history back."""
    return _size_history(spark, _orders(spark, tables_dir), "batch_date", repo_path)


def dq_rate_anomaly(spark: SparkSession, tables_dir: str, max_rate: float = 2.0) -> DataFrame:
    """Warn when a daily order batch is more than ``max_rate`` times the batch before it."""
    hist = _size_history(spark, _orders(spark, tables_dir), "batch_date", None)
    r = rate_of_change(hist, max_rate)
    return r.select(
        F.date_from_unix_date((F.col("dataset_date") / 86_400_000).cast("int")).alias("batch_date"),
        F.col("value").cast("bigint").alias("size"),
        F.col("previous").cast("bigint").alias("previous_size"),
        "ratio", "status",
    )


def page_events_volume_anomaly(spark: SparkSession, tables_dir: str, max_rate: float = 2.0) -> DataFrame:
    """Daily page-event volume per partition day, warning when a day more than doubles the day before."""
    hist = _size_history(spark, read_table(spark, tables_dir, "page_events"), "date_", None)
    r = rate_of_change(hist, max_rate)
    return r.select(
        F.date_from_unix_date((F.col("dataset_date") / 86_400_000).cast("int")).alias("date_"),
        F.col("value").cast("bigint").alias("rows"),
        F.col("previous").cast("bigint").alias("previous_rows"),
        "ratio", "status",
    )


# Reference SQL (DuckDB).
DAILY_SIZE_HISTORY_SQL = """
SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(count(*) AS DOUBLE) AS value,
       CAST(date_diff('day', DATE '1970-01-01', batch_date) AS BIGINT) * 86400000 AS dataset_date
FROM order_batches GROUP BY batch_date
"""


def _rate_sql(table: str, day: str, size: str, previous: str) -> str:
    return f"""
WITH s AS (SELECT {day}, count(*) AS {size} FROM {table} GROUP BY {day}),
     l AS (SELECT {day}, {size}, lag({size}) OVER (ORDER BY {day}) AS {previous} FROM s)
SELECT {day}, {size}, {previous}, CAST({size} AS DOUBLE) / {previous} AS ratio,
       CASE WHEN CAST({size} AS DOUBLE) / {previous} > 2 THEN 'Warning' ELSE 'Success' END AS status
FROM l
"""


BATCH_RATE_ANOMALY_SQL = _rate_sql("order_batches", "batch_date", "size", "previous_size")
DAILY_VOLUME_ANOMALY_SQL = _rate_sql("page_events", "date_", "rows", "previous_rows")

TEXT_VALUE_TYPES_SQL = """
WITH v AS (SELECT 'label' AS column_name, label AS x FROM order_batches
           UNION ALL SELECT 'status', status FROM order_batches),
     c AS (SELECT column_name,
                  CASE WHEN x IS NULL THEN 'Unknown'
                       WHEN lower(x) IN ('true', 'false') THEN 'Boolean'
                       WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN 'Integral'
                       WHEN regexp_full_match(x, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') THEN 'Fractional'
                       ELSE 'String' END AS value_type
           FROM v),
     cols AS (SELECT * FROM (VALUES ('label'), ('status')) t(column_name)),
     kinds AS (SELECT * FROM (VALUES ('Unknown'), ('Boolean'), ('Integral'), ('Fractional'), ('String')) t(value_type))
SELECT cols.column_name, kinds.value_type, count(c.value_type) AS rows
FROM cols CROSS JOIN kinds
LEFT JOIN c ON c.column_name = cols.column_name AND c.value_type = kinds.value_type
GROUP BY cols.column_name, kinds.value_type
"""

ORDER_CHECKS_SQL = """
WITH t AS (SELECT count(*) AS n, count(order_id) AS ids,
                  count(*) FILTER (WHERE status IS NULL OR status IN ('CONFIRMED', 'PENDING', 'DELETED')) AS in_set,
                  count(*) FILTER (WHERE coalesce(amount, 0) >= 0) AS non_negative, max(amount) AS top
           FROM order_batches),
     u AS (SELECT count(*) FILTER (WHERE c = 1) AS once, sum(c) AS total
           FROM (SELECT order_id, count(*) AS c FROM order_batches WHERE order_id IS NOT NULL GROUP BY order_id)),
     m AS (
       SELECT 1 AS position, 'Size == 5' AS constraint_name, CAST(n AS DOUBLE) AS metric, 5.0 AS target FROM t
       UNION ALL SELECT 2, 'order_id is complete', CAST(ids AS DOUBLE) / nullif(n, 0), 1.0 FROM t
       UNION ALL SELECT 3, 'order_id is unique', CAST(once AS DOUBLE) / nullif(total, 0), 1.0 FROM u
       UNION ALL SELECT 4, 'productName is complete', CAST(NULL AS DOUBLE), 1.0
       UNION ALL SELECT 5, 'status contained in CONFIRMED, PENDING, DELETED', CAST(in_set AS DOUBLE) / nullif(n, 0), 1.0 FROM t
       UNION ALL SELECT 6, 'amount is non-negative', CAST(non_negative AS DOUBLE) / nullif(n, 0), 1.0 FROM t
       UNION ALL SELECT 7, 'Maximum amount == 100', top, 100.0 FROM t),
     s AS (SELECT position, constraint_name, metric,
                  CASE WHEN metric = target THEN 'Success' ELSE 'Failure' END AS status FROM m)
SELECT CAST(position AS INTEGER) AS position, constraint_name, metric, status,
       CASE WHEN bool_or(status = 'Failure') OVER () THEN 'Error' ELSE 'Success' END AS check_status
FROM s
"""

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value FROM order_batches
           UNION ALL SELECT 'label', label FROM order_batches
           UNION ALL SELECT 'amount', CAST(amount AS VARCHAR) FROM order_batches
           UNION ALL SELECT 'status', status FROM order_batches
           UNION ALL SELECT 'batch_date', strftime(batch_date, '%Y-%m-%d') FROM order_batches),
     c AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY column_name, value),
     q AS (SELECT column_name, count(*) AS n, sum(rows) AS total FROM c GROUP BY column_name)
SELECT c.column_name, c.value, c.rows, CAST(c.rows AS DOUBLE) / q.total AS ratio
FROM c JOIN q USING (column_name) WHERE q.n <= 120
"""
