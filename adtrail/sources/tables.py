"""Parquet table readers and partitioned sinks."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows of one output partition that one task writes, and how many larger partitions are divided one by one.
FILE_ROWS, LARGE_PARTITIONS = 250_000, 100


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """One named Parquet table of a tables folder (see :func:`spread_input` for ``spread``)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread_input(df) if spread else df


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    An input of few unsplittable files (one Parquet row group, one compressed
    text file) is read by as many tasks as it has splits, and all per-row work
    up to the first shuffle runs there.  Below ``min_partitions`` (default: the
    default parallelism) rows are dealt round-robin across that many tasks;
    inputs that already scan in parallel are left as they are.  Filters and
    column pruning still reach the scan below the repartition.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog (or a temporary view) by name."""
    return spark.read.table(name)


def read_parquet_merged(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read export files whose schemas have drifted, unioning their schemas.

    Leaves present in only some files are NULL elsewhere.  A leaf whose type
    changed incompatibly between files (for example int and double) cannot be
    merged by the reader; conform such batches separately and ``unionByName``
    the conformed frames.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def _mergeable(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """``files`` by the schema that they have together, in as few groups as halving leads to."""
    try:
        return {read_parquet_merged(spark, files).schema.json(): files}
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error) or len(files) == 1:
            raise
    groups: dict[str, list[str]] = {}
    for half in (files[: len(files) // 2], files[len(files) // 2 :]):
        for schema, alike in _mergeable(spark, half).items():
            groups.setdefault(schema, []).extend(alike)
    return groups


def read_parquet_drifted(spark: SparkSession, path: str) -> list[DataFrame]:
    """Export files whose leaves may have changed type, as one frame for each set of files that can be read together.

    Usually that is one.  If the schemas can't all be merged, the files are
    halved by name until they can.  Spark reads the schemas of each half in
    parallel, and types change seldom, so that takes a few jobs for any number
    of files.
    """
    try:
        return [read_parquet_merged(spark, path)]
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    groups = _mergeable(spark, sorted(spark.read.parquet(path).inputFiles()))
    return [read_parquet_merged(spark, files) for files in groups.values()]


def shared_keys(partition_by: Sequence[str], sizes: DataFrame, partitions: int, tasks: int) -> list[str]:
    """The fewest first keys by which ``partitions`` partitions can be dealt to ``tasks`` tasks and leave these alike.

    Then a folder of these keys is made by one task alone, and put in place as
    a whole.  The largest may hold an eighth of a task's share, and ``FILE_ROWS`` rows.
    """
    for k in range(1, len(partition_by) if partitions > tasks else 1):
        folders = sizes.groupBy(*partition_by[:k]).agg(F.count(F.lit(1)).alias("partitions"), F.sum("rows").alias("rows"))
        held, rows = folders.agg(F.max("partitions"), F.max("rows")).first()
        if 8 * held * tasks <= partitions and rows <= FILE_ROWS:
            return list(partition_by[:k])
    return list(partition_by)


def divide_partitions(df: DataFrame, partition_by: Sequence[str], sizes: DataFrame) -> DataFrame:
    """Rows hashed by output partition, for a write that makes one file of each partition of up to ``FILE_ROWS`` rows.

    ``sizes`` has the columns ``partition_by`` and ``rows``.  There is one task
    per partition, up to the session's shuffle width: writing many small
    partitions costs per file and not per byte, so tasks sized by bytes would
    be few and slow.  Where there are many, partitions with the same first keys
    share a task, which makes their common folders once (see :func:`shared_keys`).
    Larger partitions are divided over several tasks.

    Which of them a row goes to depends on its content alone, not on the order
    of rows: a row that is computed again, as its executor was lost, goes to the
    same task as before.  Maps have no hash and don't count.
    """
    spark = df.sparkSession
    partitions, most = sizes.agg(F.count(F.lit(1)), F.max("rows")).first()
    width = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tasks = max(1, min(partitions, width))
    if not most or most <= FILE_ROWS:
        return df.repartition(tasks, *shared_keys(partition_by, sizes, partitions, tasks))
    large = sizes.where(F.col("rows") > FILE_ROWS).limit(LARGE_PARTITIONS + 1).collect()
    if len(large) > LARGE_PARTITIONS:  # most partitions are large, so size-based tasks suit them
        return df.hint("rebalance", *partition_by)
    files = F.lit(1)
    for row in large:
        here = F.lit(True)
        for c in partition_by:
            here = here & F.col(c).eqNullSafe(F.lit(row[c]))
        files = F.when(here, F.lit(-(-row["rows"] // FILE_ROWS))).otherwise(files)
    hashed = [F.col(f"`{f.name}`") for f in df.schema if '"type":"map"' not in f.dataType.json()]
    tasks = min(width, tasks + sum(-(-row["rows"] // FILE_ROWS) for row in large))
    return df.withColumn("_file", F.pmod(F.xxhash64(*hashed), files)).repartition(tasks, *partition_by, "_file").drop("_file")


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True) -> None:
    """Write Parquet partitioned by ``partition_by``, replacing the whole target (earlier snapshots included).

    ``rebalance`` lets Spark size the tasks by bytes.
    """
    out = df.hint("rebalance", *partition_by) if rebalance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with declared types, so partition values such
    as hour '05' or account '007' keep their text instead of being inferred as numbers."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
