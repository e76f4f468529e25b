"""Data-quality analyzers, constraint checks and a metrics repository.

Every analyzer is one aggregation over the table (plus one grouping for
uniqueness and for value histograms); results are small DataFrames with one
row per column, value or constraint, so nothing is brought to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.sketches import approx_distinct
from adtrail.session import ensure_checkpoint_dir

# A column is categorical (gets a value histogram) with at most this many distinct values, NULL counting as one.
HISTOGRAM_MAX_DISTINCT = 120
# Value classes of text columns, in the order they are tested.
VALUE_TYPES = ("Unknown", "Boolean", "Integral", "Fractional", "String")


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _rows_from_struct_array(df: DataFrame, items: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*items)))


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Completeness, estimated distinct count and numeric minimum and maximum of each column, in one pass."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), approx_distinct(F.col(c), types[c]).alias(f"d{i}")]
        if _numeric(types[c]):
            aggs += [F.min(F.col(c)).cast("double").alias(f"lo{i}"), F.max(F.col(c)).cast("double").alias(f"hi{i}")]
    one = df.agg(*aggs)
    items = []
    for i, c in enumerate(columns):
        num = _numeric(types[c])
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.try_divide(F.col(f"n{i}").cast("double"), F.col("_rows").cast("double")).alias("completeness"),
                F.col(f"d{i}").cast("bigint").alias("distinct_estimate"),
                (F.col(f"lo{i}") if num else F.lit(None).cast("double")).alias("minimum"),
                (F.col(f"hi{i}") if num else F.lit(None).cast("double")).alias("maximum"),
            )
        )
    return _rows_from_struct_array(one, items)


def value_type(c: Column) -> Column:
    """Class of a text value: Unknown (NULL), Boolean, Integral, Fractional or String."""
    return (
        F.when(c.isNull(), F.lit("Unknown"))
        .when(F.lower(c).isin("true", "false"), F.lit("Boolean"))
        .when(c.rlike(r"^[+-]?[0-9]+\z"), F.lit("Integral"))
        .when(c.rlike(r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"), F.lit("Fractional"))
        .otherwise(F.lit("String"))
    )


def type_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of each value class per text column (zero counts included), in one pass."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [
        F.count_if(value_type(F.col(c)) == t).alias(f"c{i}_{j}")
        for i, c in enumerate(columns)
        for j, t in enumerate(VALUE_TYPES)
    ]
    one = df.agg(*aggs)
    items = [
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("value_type"), F.col(f"c{i}_{j}").alias("rows"))
        for i, c in enumerate(columns)
        for j, t in enumerate(VALUE_TYPES)
    ]
    return _rows_from_struct_array(one, items)


def histogram(df: DataFrame, columns: Sequence[str] | None = None, max_distinct: int = HISTOGRAM_MAX_DISTINCT) -> DataFrame:
    """Count and share of each value of the categorical columns (at most ``max_distinct`` values, NULL included).

    A first pass estimates every column's cardinality; only columns whose
    estimate is within four times the limit are unpivoted and counted exactly,
    so high-cardinality columns never reach the shuffle.  The exact count then
    decides which columns qualify.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    est = df.agg(*[approx_distinct(F.col(c), types[c]).alias(f"d{i}") for i, c in enumerate(columns)]).first()
    candidates = [c for i, c in enumerate(columns) if est[f"d{i}"] <= 4 * max_distinct]
    if not candidates:
        return df.sparkSession.createDataFrame([], "column_name string, value string, rows bigint, ratio double")
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(F.col(c), types[c]).alias("value"))
                            for c in candidates])).alias("p")
    ).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name")
    scored = counts.withColumns({"_values": F.count(F.lit(1)).over(w), "_total": F.sum("rows").over(w)})
    return scored.where(F.col("_values") <= max_distinct).select(
        "column_name", "value", "rows", (F.col("rows") / F.col("_total")).alias("ratio")
    )


def _code(kind: str, expected: Column | None = None, values: Column | None = None) -> Column:
    """Python source of a :class:`Constraint` on the column named in ``column_name``."""
    def quoted(text: Column) -> Column:
        escaped = F.regexp_replace(F.regexp_replace(text, r'([\\\\"])', r'\\$1'), "\n", r"\\n")
        return F.concat(F.lit('"'), escaped, F.lit('"'))

    parts = [F.lit(f'Constraint("{kind}", '), quoted(F.col("column_name"))]
    if expected is not None:
        parts += [F.lit(", expected="), expected]
    if values is not None:
        parts += [F.lit(", values=("), F.array_join(F.transform(values, quoted), ", "), F.lit(",)")]
    return F.concat(*parts, F.lit(")"))


def suggest_constraints(df: DataFrame, completeness_floor: float = 0.2, categorical_coverage: float = 0.9) -> DataFrame:
    """Propose constraints per column from its profile, value classes and histogram.

    Rules: complete when no value is NULL; a completeness floor (rounded down to
    two places) when some are; a data type when every non-NULL text value is
    Integral, Fractional or Boolean; an allowed set for categorical text
    columns; the smallest set of values covering ``categorical_coverage`` of
    the rows when the rest is a rare tail; non-negative when a numeric
    column's minimum is at least 0.
    """
    prof = profile(df)
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    kinds = type_counts(df, text_cols) if text_cols else None
    hist = histogram(df, text_cols) if text_cols else None
    out = []
    complete = prof.where(F.col("completeness") == 1).select(
        "column_name", F.lit("CompleteIfComplete").alias("rule"),
        F.lit("'column' is not null").alias("description"),
        _code("complete").alias("code"),
    )
    out.append(complete)
    floor = F.floor(F.col("completeness") * 100) / 100
    retain = prof.where((F.col("completeness") < 1) & (F.col("completeness") >= completeness_floor)).select(
        "column_name", F.lit("RetainCompleteness").alias("rule"),
        F.concat(F.lit("'column' has less than "), ((1 - floor) * 100).cast("int").cast("string"),
                 F.lit("% missing values")).alias("description"),
        _code("complete", floor.cast("string")).alias("code"),
    )
    out.append(retain)
    nonneg = prof.where(F.col("minimum") >= 0).select(
        "column_name", F.lit("NonNegativeNumbers").alias("rule"),
        F.lit("'column' has no negative values").alias("description"),
        _code("non_negative").alias("code"),
    )
    out.append(nonneg)
    if kinds is not None:
        typed = kinds.groupBy("column_name").agg(
            F.sum(F.when(F.col("value_type") != "Unknown", F.col("rows"))).alias("known"),
            F.max_by("value_type", F.when(F.col("value_type") != "Unknown", F.col("rows"))).alias("top"),
            F.max(F.when(F.col("value_type") != "Unknown", F.col("rows"))).alias("top_rows"),
        )
        retain_type = typed.where(
            (F.col("known") > 0) & (F.col("top_rows") == F.col("known")) & F.col("top").isin("Integral", "Fractional", "Boolean")
        ).select(
            "column_name", F.lit("RetainType").alias("rule"),
            F.concat(F.lit("'column' has type "), "top").alias("description"),
            _code("type", values=F.array("top")).alias("code"),
        )
        out.append(retain_type)
    if hist is not None:
        values = hist.where(F.col("value").isNotNull())
        w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
        ranked = values.withColumn("_cum", F.sum("ratio").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        ranked = ranked.withColumn("_prev", F.coalesce(F.lag("_cum").over(w), F.lit(0.0)))
        cats = ranked.groupBy("column_name").agg(
            F.array_sort(F.collect_list("value")).alias("all_values"),
            F.array_sort(F.collect_list(F.when(F.col("_prev") < categorical_coverage, F.col("value")))).alias("top_values"),
            F.sum("ratio").alias("covered"),
            F.min("rows").alias("min_rows"),
        )

        full = cats.select(
            "column_name", F.lit("CategoricalRange").alias("rule"),
            F.concat(F.lit("'column' has value range "), F.array_join("all_values", ", ")).alias("description"),
            _code("contained_in", values=F.col("all_values")).alias("code"),
        )
        partial = cats.where(F.size("top_values") < F.size("all_values")).select(
            "column_name", F.lit("FractionalCategoricalRange").alias("rule"),
            F.concat(F.lit("'column' has value range "), F.array_join("top_values", ", "),
                     F.lit(f" for at least {int(categorical_coverage * 100)}% of values")).alias("description"),
            _code("contained_in", F.lit(str(categorical_coverage)), F.col("top_values")).alias("code"),
        )
        out += [full, partial]
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


@dataclass(frozen=True)
class Constraint:
    """One check: ``kind`` is size, complete, unique, contained_in, non_negative, type or max.

    ``expected`` is the value of a size or maximum, and for the other kinds the
    least share of rows that must comply (default: all).  ``values`` are the
    allowed values, or for ``type`` the allowed class of text values.
    """

    kind: str
    column: str | None = None
    expected: float | None = None
    values: tuple[str, ...] = field(default=())

    @property
    def name(self) -> str:
        if self.kind == "size":
            return f"Size == {int(self.expected)}" if self.expected is not None else "Size"
        if self.kind == "contained_in":
            return f"{self.column} contained in {', '.join(self.values)}"
        if self.kind == "max":
            return f"Maximum {self.column} == {self.expected:g}"
        if self.kind == "type":
            return f"{self.column} has type {', '.join(self.values)}"
        label = {"complete": "complete", "unique": "unique", "non_negative": "non-negative"}[self.kind]
        return f"{self.column} is {label}"


def _metric(c: Constraint) -> Column:
    col = F.col(c.column) if c.column else None
    rows = F.count(F.lit(1)).cast("double")
    if c.kind == "size":
        return F.count(F.lit(1)).cast("double")
    if c.kind == "complete":
        return F.try_divide(F.count(col).cast("double"), rows)
    if c.kind == "contained_in":
        return F.try_divide(F.count_if(col.isNull() | col.isin(*c.values)).cast("double"), rows)
    if c.kind == "non_negative":
        return F.try_divide(F.count_if(F.coalesce(col.cast("double"), F.lit(0.0)) >= 0).cast("double"), rows)
    if c.kind == "type":
        return F.try_divide(F.count_if(value_type(col).isin(*c.values, "Unknown")).cast("double"), rows)
    if c.kind == "max":
        return F.max(col).cast("double")
    raise ValueError(c.kind)


def _passes(c: Constraint, m: Column) -> Column:
    if c.kind == "size":
        return m == F.lit(float(c.expected))
    if c.kind == "max":
        return m == F.lit(float(c.expected))
    return m >= F.lit(1.0 if c.expected is None else float(c.expected))


def verify(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Run a check suite: one row per constraint (position, name, metric, status) plus the overall status.

    Column names are checked against the schema first, so a missing column fails
    only its own constraint.  All scalar metrics share one aggregation; each
    uniqueness constraint adds one grouping by its column.  A NULL metric (an
    empty table, a missing column) fails.
    """
    spark = df.sparkSession
    present = set(df.columns)
    shared, parts = [], []
    for pos, c in enumerate(constraints, start=1):
        if c.column is not None and c.column not in present:
            parts.append(spark.createDataFrame([(pos, c.name, None, "Failure")],
                                               "position int, constraint_name string, metric double, status string"))
        elif c.kind == "unique":
            counts = df.where(F.col(c.column).isNotNull()).groupBy(c.column).agg(F.count(F.lit(1)).alias("n"))
            m = F.try_divide(F.count_if(F.col("n") == 1).cast("double"), F.sum("n").cast("double"))
            one = counts.agg(m.alias("metric"))
            parts.append(one.select(
                F.lit(pos).alias("position"), F.lit(c.name).alias("constraint_name"), F.col("metric"),
                F.when(F.coalesce(F.col("metric") == 1.0, F.lit(False)), "Success").otherwise("Failure").alias("status"),
            ))
        else:
            shared.append((pos, c))
    if shared:
        one = df.agg(*[_metric(c).alias(f"m{pos}") for pos, c in shared])
        items = [
            F.struct(
                F.lit(pos).alias("position"), F.lit(c.name).alias("constraint_name"),
                F.col(f"m{pos}").alias("metric"),
                F.when(F.coalesce(_passes(c, F.col(f"m{pos}")), F.lit(False)), "Success").otherwise("Failure").alias("status"),
            )
            for pos, c in shared
        ]
        parts.append(_rows_from_struct_array(one, items))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    overall = F.when(F.max((F.col("status") == "Failure").cast("int")).over(Window.partitionBy()) == 1, "Error").otherwise("Success")
    return rows.withColumn("check_status", overall).orderBy("position").select(
        F.col("position").cast("int"), "constraint_name", F.col("metric").cast("double"), "status", "check_status"
    )


# ---------------------------------------------------------------------------
# Metrics repository
# ---------------------------------------------------------------------------

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("dataset_date", T.LongType()),
    ]
)
_METRIC_KEY = ("entity", "instance", "name")


def run_key(day: Column) -> Column:
    """Run key of a daily batch: its midnight UTC in epoch milliseconds."""
    return F.datediff(day, F.lit(dt.date(1970, 1, 1))).cast("bigint") * 86_400_000


def run_key_of(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


class MetricsRepository:
    """Metrics of analysis runs, kept as Parquet partitioned by run key (``dataset_date``).

    Saving merges by metric: within a run key, a metric saved again replaces
    the earlier value and other metrics of that key are kept.  Only the
    partitions of the saved run keys are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        ensure_checkpoint_dir(spark)

    def load(self) -> DataFrame:
        try:
            df = self.spark.read.schema(METRIC_SCHEMA).parquet(self.path)
            df.schema
            return df.select(*METRIC_SCHEMA.fieldNames())
        except AnalysisException:
            return self.spark.createDataFrame([], METRIC_SCHEMA)

    def save(self, metrics: DataFrame) -> None:
        """Save rows of (entity, instance, name, value, dataset_date)."""
        new = metrics.select(*[F.col(f.name).cast(f.dataType) for f in METRIC_SCHEMA.fields])
        keys = new.select("dataset_date").distinct()
        old = self.load().join(keys, "dataset_date", "left_semi")
        kept = old.join(new.select(*_METRIC_KEY, "dataset_date"), [*_METRIC_KEY, "dataset_date"], "left_anti")
        merged = kept.unionByName(new).checkpoint(eager=True)
        (
            merged.repartition("dataset_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("dataset_date").parquet(self.path)
        )

    def history(self, name: str, entity: str = "Dataset", instance: str = "*") -> DataFrame:
        """The saved values of one metric, one row per run key."""
        m = self.load()
        return m.where((F.col("name") == name) & (F.col("entity") == entity) & (F.col("instance") == instance))


def daily_sizes(df: DataFrame, day_col: str) -> DataFrame:
    """Size metric rows (entity 'Dataset', instance '*', name 'Size') per day of ``day_col``."""
    return df.groupBy(day_col).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("Dataset").alias("entity"), F.lit("*").alias("instance"), F.lit("Size").alias("name"),
        "value", run_key(F.col(day_col)).alias("dataset_date"),
    )


def rate_of_change(history: DataFrame, max_rate: float = 2.0) -> DataFrame:
    """Per run in run-key order: the value, the previous run's value, their ratio and
    'Warning' when the ratio exceeds ``max_rate`` (strictly), else 'Success'.

    The series has one row per run (a day), so ordering it in one window is cheap.
    """
    w = Window.orderBy("dataset_date")
    prev = F.lag("value").over(w)
    ratio = F.try_divide(F.col("value"), F.col("previous"))
    return (
        history.select("dataset_date", "value")
        .withColumn("previous", prev)
        .withColumn("ratio", ratio)
        .withColumn("status", F.when(F.coalesce(F.col("ratio") > max_rate, F.lit(False)), "Warning").otherwise("Success"))
    )
