"""Conform nested exports to a declared flat schema.

A report specification lists, per struct root, the leaves to keep and their
target types.  :func:`flatten_to_schema` turns them into one ``select``: every
declared leaf is lifted out of its root and converted to its type, and leaves
missing from the input (absent root, root that is not a struct, absent leaf)
become typed NULLs.  Conversions never fail on dirty values; they give NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.naming import snake_name
from adtrail.functions.strings import clean_string

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)

# Integer text: optional sign, digits, optional fraction (dropped); surrounding
# characters up to U+0020 are ignored.  Exponents and other text are not integers.
_INTEGER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


@dataclass(frozen=True)
class Leaf:
    """One declared leaf: ``path`` inside ``root``, output ``name`` and ``dtype``."""

    root: str
    path: tuple[str, ...]
    name: str
    dtype: T.DataType


def declared_leaves(schema: T.StructType, prefixed: Iterable[str] = ()) -> list[Leaf]:
    """Flat leaves of a two-level declared schema.

    A leaf is named ``snake(leaf)``, or ``snake(root)_snake(leaf)`` when its root
    is prefixed.  Colliding names are rejected, since one would silently
    overwrite the other.
    """
    prefixed = set(prefixed)
    leaves: list[Leaf] = []
    for root in schema.fields:
        if not isinstance(root.dataType, T.StructType):
            raise ValueError(f"declared root {root.name!r} is not a struct")
        for leaf in root.dataType.fields:
            name = snake_name(leaf.name)
            if root.name in prefixed:
                name = f"{snake_name(root.name)}_{name}"
            leaves.append(Leaf(root.name, (leaf.name,), name, leaf.dataType))
    check_unique_names([lf.name for lf in leaves])
    return leaves


def check_unique_names(names: Sequence[str]) -> None:
    seen: set[str] = set()
    dup = sorted({n for n in names if n in seen or seen.add(n)})
    if dup:
        raise ValueError(f"column specification has colliding flat names: {dup}")


def field_type(schema: T.StructType, path: Sequence[str]) -> T.DataType | None:
    """Type at a nested path, or None when any step is absent or not a struct."""
    dtype: T.DataType = schema
    for step in path:
        if not isinstance(dtype, T.StructType) or step not in dtype.fieldNames():
            return None
        dtype = dtype[step].dataType
    return dtype


def integer_from_text(c: Column) -> Column:
    """Integer from text, truncating any fraction; NULL for other text or overflow."""
    t = F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(_INTEGER_TEXT), whole.try_cast("bigint"))


def convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert a column to ``target`` without failing: bad values give NULL.

    Fractions truncate toward zero when the target is integral; integer text
    is trimmed and truncated; other text gives NULL.
    """
    if source == target:
        return c
    if isinstance(target, _INTEGRAL):
        if isinstance(source, T.StringType):
            return integer_from_text(c).try_cast(target)
        if isinstance(source, _INTEGRAL + _FRACTIONAL + (T.BooleanType,)):
            return c.try_cast(target)
        return F.lit(None).cast(target)
    if isinstance(target, _FRACTIONAL):
        if isinstance(source, T.StringType):
            return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "").try_cast(target)
        if isinstance(source, _INTEGRAL + _FRACTIONAL):
            return c.try_cast(target)
        return F.lit(None).cast(target)
    if isinstance(target, T.StringType):
        if isinstance(source, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(c)
        return c.try_cast(target)
    if isinstance(target, T.ArrayType):
        if isinstance(source, T.ArrayType):
            return F.transform(c, lambda e: convert(e, source.elementType, target.elementType))
        return F.lit(None).cast(target)
    return c.try_cast(target)


def leaf_column(schema: T.StructType, root: str, path: Sequence[str], dtype: T.DataType) -> Column:
    """Typed value of ``root.path``; a typed NULL when it is absent from ``schema``."""
    source = field_type(schema, (root, *path))
    if source is None:
        return F.lit(None).cast(dtype)
    c = F.col(root)
    for step in path:
        c = c.getField(step)
    return convert(c, source, dtype)


def flatten_to_schema(df: DataFrame, leaves: Sequence[Leaf], keep: Sequence[str] = ()) -> DataFrame:
    """One ``select`` of every declared leaf, typed and named, plus ``keep`` columns as they are."""
    schema = df.schema
    cols = [leaf_column(schema, lf.root, lf.path, lf.dtype).alias(lf.name) for lf in leaves]
    return df.select(*cols, *[F.col(k) for k in keep])


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL by a zero of each column's own type (NaN is left alone)."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in columns})


def clean_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the listed string columns and turn empty-like sentinels into NULL."""
    return df.withColumns({c: clean_string(c) for c in columns})


def clean_all_strings(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_strings` to every top-level string column."""
    return clean_strings(df, [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
