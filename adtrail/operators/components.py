"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where a lost executor can't take it away."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task, replaced by one link from each row to the smallest that it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (above := parent.setdefault(x, x)) != x:
            parent[x] = parent[above]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["high", "low"])


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``links``, two columns of integer ids.

    ``component`` is the smallest id reachable.  Each task first joins its own
    links by union-find.  Then every id tells its neighbours of the smallest id
    it knows, first to larger and then to smaller neighbours, until links only
    lead to the smallest id of their component: a number of steps that grows
    with the logarithm of the longest path.  Links stay in the cluster.
    """
    a, b = links.columns
    links = checkpointed(links.where(F.col(a) != F.col(b)).select(F.col(a).cast("long"), F.col(b).cast("long"))
                         .mapInArrow(_union_find, "high long, low long").distinct())
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = links.union(links.select("low", "high"))
        least = both.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("near")).select("id", F.least("id", "near").alias("least"))
        large = both.join(least, F.col("high") == F.col("id")).where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = large.where("high != low").distinct()
        small = large.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("least"))
        links = large.join(small, F.col("high") == F.col("id")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = checkpointed(links.union(small.select("id", "least")).where("high != low").distinct())
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
