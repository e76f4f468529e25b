"""LIBSVM text lines: ``LABEL IDX:VALUE ...`` with 1-based ascending indices.

Lines are parsed with Spark expressions; a line that does not parse stops the
job with an error naming the line, rather than being skipped.  The feature
count is the largest index over the whole table (one aggregate).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAIR = r"^[0-9]+:[^: ]+$"


def parse_libsvm(lines: DataFrame, line_col: str = "line", key_col: str = "line_id",
                 num_features: int | None = None) -> DataFrame:
    """``key, label double, num_features int, indices array<int> (0-based), values array<double>``."""
    tokens = F.split(F.trim(F.col(line_col)), " ", -1)
    label = F.get(tokens, 0).try_cast("double")
    pairs = F.transform(F.slice(tokens, 2, F.size(tokens)), lambda p: F.split(p, ":", 2))
    idx = F.transform(pairs, lambda kv: (kv[0].try_cast("int") - 1))
    vals = F.transform(pairs, lambda kv: kv[1].try_cast("double"))
    well_formed = (
        label.isNotNull()
        & F.forall(F.slice(tokens, 2, F.size(tokens)), lambda p: p.rlike(_PAIR))
        & F.forall(idx, lambda i: i.isNotNull() & (i >= 0))
        & F.forall(vals, lambda v: v.isNotNull())
        & F.forall(F.sequence(F.lit(1), F.greatest(F.size(idx) - 1, F.lit(1))),
                   lambda k: (F.size(idx) < 2) | (F.get(idx, k) > F.get(idx, k - 1)))
    )
    checked = F.when(well_formed, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("LIBSVM line does not parse: "), F.col(key_col).cast("string")))
    )
    parsed = lines.select(key_col, label.alias("label"), idx.alias("indices"), vals.alias("values"),
                          checked.alias("_ok"))
    parsed = parsed.where("_ok").drop("_ok")
    if num_features is None:
        top = parsed.agg(F.max(F.array_max("indices"))).first()[0]
        num_features = 0 if top is None else int(top) + 1
    return parsed.select(key_col, "label", F.lit(num_features).cast("int").alias("num_features"), "indices", "values")


@F.udf(VectorUDT())
def _sparse_vector(size, indices, values):
    return Vectors.sparse(size, indices, values)


def sparse_features(parsed: DataFrame, out_col: str = "features") -> DataFrame:
    """Add a sparse ML vector of ``num_features`` entries; for many features of which each row has few."""
    return parsed.withColumn(out_col, _sparse_vector("num_features", "indices", "values"))


def dense_features(parsed: DataFrame, out_col: str = "features") -> DataFrame:
    """Add a dense ML vector of ``num_features`` entries built from the sparse index and value lists."""
    entries = F.map_from_arrays("indices", "values")
    dense = F.transform(F.sequence(F.lit(0), F.col("num_features") - 1),
                        lambda i: F.coalesce(F.element_at(entries, i), F.lit(0.0)))
    return parsed.withColumn(out_col, array_to_vector(F.when(F.col("num_features") > 0, dense).otherwise(F.array().cast("array<double>"))))
