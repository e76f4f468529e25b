"""Column-name mappings of the keyword export: nested camelCase fields to
snake_case columns, and the report's snake_case columns back to camelCase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtrail.functions.naming import camel_case, snake_case
from adtrail.operators.reports import normalize_report
from adtrail.plans.report_specs import KEYWORDS
from adtrail.sources.tables import read_parquet_drifted, table_path


def field_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, own name) of every field at any depth, in schema order."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        out.append((path, f.name))
        dtype = f.dataType
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            out += field_paths(dtype, f"{path}.")
    return out


def columns_to_snake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the keyword export schema, at any depth, with its snake_case name."""
    schemas = [part.schema for part in read_parquet_drifted(spark, table_path(tables_dir, "keyword_report"))]
    fields = list(dict.fromkeys(field for schema in schemas for field in field_paths(schema)))
    names = spark.createDataFrame(fields, "path string, name string")
    return names.select("path", snake_case("name").alias("snake_name"))


def columns_to_camel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword report's output column names mapped back to camelCase."""
    report = normalize_report(read_parquet_drifted(spark, table_path(tables_dir, "keyword_report"))[0], KEYWORDS)
    names = spark.createDataFrame([(c,) for c in report.columns], "snake_name string")
    return names.select("snake_name", camel_case("snake_name").alias("camel_name"))
