"""Rows that share an id but not the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.components import checkpointed
from adtrail.llm.contamination import BROADCAST_ROWS


def tell_namesakes(df: DataFrame, id_column: str, text: str, name: str) -> DataFrame:
    """``df`` with a long ``name``: a hash of the text where another text has the same id, else 0.

    The id and ``name`` together stand for one text.  As nearly all rows have
    0, the column takes next to no room in a shuffle.  Rows without an id have 0.
    """
    texts = df.select(F.col(id_column).alias(id_column), F.xxhash64(F.col(text)).alias(name)).where(F.col(id_column).isNotNull())
    shared = checkpointed(texts.groupBy(id_column).agg(F.min(name).alias("low"), F.max(name).alias("high"))
                          .where("low < high").select(id_column, F.lit(True).alias(name)))
    found = shared.count()
    if not found:
        return df.withColumn(name, F.lit(0).cast("long"))
    marked = df.join(F.broadcast(shared) if found <= BROADCAST_ROWS else shared, id_column, "left")
    return marked.withColumn(name, F.when(F.col(name), F.xxhash64(F.col(text))).otherwise(F.lit(0).cast("long")))
