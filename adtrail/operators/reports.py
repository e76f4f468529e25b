"""The report normalization pipeline shared by every ad-report export.

A :class:`ReportSpec` is a frozen description of one report: its declared
nested schema, the roots whose leaves get a prefix, the columns to zero-fill,
the output partition columns, and an optional report-specific step.
:func:`normalize_report` applies it as a chain of projections, so the whole
conversion is a single narrow stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.strings import parse_date, to_json_or_null
from adtrail.operators.conform import Leaf, check_unique_names, clean_strings, declared_leaves, leaf_column

# Columns that identify an export run; kept alongside report rows when a job
# needs to order or replace runs.
RUN_COLUMNS = ("export_id", "exported_at")


@dataclass(frozen=True)
class ReportSpec:
    """Declarative description of one ad report."""

    name: str
    schema: T.StructType
    prefixed: tuple[str, ...] = ()
    zero_fill: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ("account_id", "date_")
    # Leaves read from deeper paths, appended after account_id: (root, path, name, type).
    tail_leaves: tuple[Leaf, ...] = ()
    # Columns added by ``step``, appended at the end.
    added_columns: tuple[str, ...] = ()
    # Report-specific change of the column expressions (name -> Column), applied before cleaning.
    step: Callable[[dict[str, Column]], dict[str, Column]] | None = field(default=None, compare=False)

    @property
    def leaves(self) -> list[Leaf]:
        return declared_leaves(self.schema, self.prefixed)

    @property
    def output_columns(self) -> list[str]:
        names = ["date_" if lf.name == "date" else lf.name for lf in self.leaves]
        names += ["account_id"] + [lf.name for lf in self.tail_leaves] + list(self.added_columns)
        check_unique_names(names)
        return names

    def __post_init__(self) -> None:
        self.output_columns  # validates names eagerly
        unknown = set(self.zero_fill) - {lf.name for lf in self.leaves}
        if unknown:
            raise ValueError(f"{self.name}: zero-fill columns not declared: {sorted(unknown)}")


def normalize_report(df: DataFrame, spec: ReportSpec, keep_run_columns: bool = False) -> DataFrame:
    """Nested export rows -> flat, typed, cleaned report rows (one per input row).

    Steps: lift and type every declared leaf (absent ones are typed NULLs),
    zero-fill, parse ``segments.date`` into ``date_``, turn arrays into JSON
    text, apply the report's own step, and clean every string column last.
    The values are one projection and the cleaning a second, so the whole
    conversion is a single narrow stage.  With ``keep_run_columns`` the export
    run id and time are carried at the end for run-aware jobs.
    """
    if "account_id" not in df.columns:
        raise ValueError(f"{spec.name}: input needs an account_id column")
    run_cols = [c for c in RUN_COLUMNS if keep_run_columns]
    leaves = spec.leaves + list(spec.tail_leaves)
    schema = df.schema
    cols: dict[str, Column] = {lf.name: leaf_column(schema, lf.root, lf.path, lf.dtype) for lf in leaves}
    for name in spec.zero_fill:
        dtype = next(lf.dtype for lf in leaves if lf.name == name)
        cols[name] = F.coalesce(cols[name], F.lit(0).cast(dtype))
    for lf in leaves:
        if isinstance(lf.dtype, T.ArrayType):
            cols[lf.name] = to_json_or_null(cols[lf.name])
    cols["date_"] = parse_date(cols.pop("date"))
    cols["account_id"] = F.col("account_id").cast("string")
    if spec.step is not None:
        cols = spec.step(cols)
    values = df.select(*[cols[c].alias(c) for c in spec.output_columns], *run_cols)
    strings = [f.name for f in values.schema.fields if isinstance(f.dataType, T.StringType)]
    return clean_strings(values, strings)


def report_schema(spark, spec: ReportSpec) -> T.StructType:
    """Output schema of a report, for reading its table back with declared types."""
    empty = spark.createDataFrame([], T.StructType([*spec.schema.fields, T.StructField("account_id", T.StringType())]))
    return normalize_report(empty, spec).schema
