"""JSON text columns: extract a path, promote keys to typed columns, infer a
column's schema over the whole table, and rewrite JSON without some keys."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(c: Column | str) -> Column:
    """The text of a column where it is one valid JSON object and nothing else; NULL elsewhere.

    The parsers stop at the end of a value and so pass over what follows it.
    Nothing can follow an object unnoticed both as a member of an object and as
    an element of an array.
    """
    text = _col(c)
    member = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(F.schema_of_variant(member).startswith("OBJECT") & alone, text)


def json_path(c: Column | str, path: str, checked: bool = False) -> Column:
    """Value at a JSON path as text; NULL for NULL, for text that isn't one valid JSON object and for absent paths.

    ``checked`` says that ``c`` comes from :func:`json_object`, so that several
    paths need one check.
    """
    return F.get_json_object(_col(c) if checked else json_object(c), path)


def json_to_columns(df: DataFrame, source: str, fields: Mapping[str, tuple[Sequence[str], T.DataType]],
                    drop_source: bool = False) -> DataFrame:
    """Promote JSON keys of ``source`` to typed columns with one parse per row.

    ``fields`` maps each output column to the JSON keys that may carry it (the
    first that is present and not null wins, so renamed keys can be aliased) and
    its type; values that do not convert give NULL, and so does text that isn't
    one valid JSON object.
    """
    parsed = F.from_json(json_object(source), T.MapType(T.StringType(), T.StringType()))  # keys may differ in case only
    out = df.withColumn("_json", parsed)
    cols = {}
    for name, (names, dtype) in fields.items():
        raw = F.coalesce(*[F.try_element_at("_json", F.lit(k)) for k in names])
        cols[name] = raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)
    out = out.withColumns(cols).drop("_json")
    return out.drop(source) if drop_source else out


def infer_json_schema(df: DataFrame, column: str, drop_keys: Iterable[str] = ()) -> T.StructType:
    """Schema of a JSON-object column inferred over all rows (one aggregate), less ``drop_keys``.

    Inference merges every row's type per key; decimals are read as double and
    keys with only NULLs or mixed nested shapes as string, as the JSON reader
    would type them.
    """
    spark = df.sparkSession
    ddl = df.agg(F.schema_of_variant_agg(F.try_parse_json(_col(column)))).first()[0]
    if ddl is None or not ddl.startswith("OBJECT<"):
        return T.StructType([])
    # Type names stand after ": " or "<" and outside of the backquotes around odd keys.
    typed = re.sub(r"(`(?:[^`]|``)*`)|(?<=: )OBJECT<|(?<=<)OBJECT<|^OBJECT<", lambda m: m[1] or "STRUCT<", ddl)
    typed = re.sub(r"(`(?:[^`]|``)*`)|(?<=[:<] )DECIMAL\(\d+,\s*\d+\)|(?<=<)DECIMAL\(\d+,\s*\d+\)", lambda m: m[1] or "DOUBLE", typed)
    typed = re.sub(r"(`(?:[^`]|``)*`)|(?<=: )(?:VOID|VARIANT)\b|(?<=<)(?:VOID|VARIANT)(?=>)", lambda m: m[1] or "STRING", typed)
    inferred = spark.range(0).select(F.from_json(F.lit(None).cast("string"), typed).alias("s")).schema["s"].dataType
    return T.StructType([f for f in inferred.fields if f.name not in set(drop_keys)])


def infer_text_types(df: DataFrame, column: str) -> T.StructType:
    """The keys of a column of JSON objects whose values are texts, typed by what all values of a key look like.

    A key is bigint or double if each of its non-empty values is such a number,
    else string.  One row per key reaches the driver.
    """
    entries = df.select(F.explode(F.from_json(_col(column), "map<string,string>")).alias("key", "value"))
    text = F.nullif(F.col("value"), F.lit(""))
    kinds = entries.groupBy("key").agg(
        F.count(text).alias("n"), F.count(F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))).alias("whole"),
        F.count(F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))).alias("number"))
    return T.StructType([T.StructField(k, T.LongType() if n and n == whole else T.DoubleType() if n and n == number else T.StringType())
                         for k, n, whole, number in sorted(map(tuple, kinds.collect()))])


def json_drop_keys(c: Column | str, keys: Iterable[str]) -> Column:
    """JSON object text without ``keys``, with the remaining keys sorted; NULL stays NULL."""
    keys = list(keys)
    m = F.from_json(_col(c), T.MapType(T.StringType(), T.StringType()))
    kept = F.map_filter(m, lambda k, v: ~k.isin(*keys))
    return F.when(m.isNotNull(), F.to_json(F.map_from_entries(F.array_sort(F.map_entries(kept)))))
