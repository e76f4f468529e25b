"""Made-up inputs at the edges of what jobs accept: part files, drifted types, hot partitions, odd values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtrail.functions.agents import classify_agent
from adtrail.functions.json import infer_json_schema
from adtrail.functions.sketches import approx_distinct
from adtrail.operators.products import product_decimal
from adtrail.operators.quality import Constraint, verify
from adtrail.plans import models, reports
from adtrail.session import new_work_path
from adtrail.sources import tables
from adtrail.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def parted(spark, tiny):
    """Tables stored as folders of part files, with the rows of each export run spread over them."""
    base = new_work_path(spark, "test_parts")
    for name in ("campaign_report", "page_events"):
        read_table(spark, tiny, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def test_exports_whose_types_drift(spark, tiny):
    base = new_work_path(spark, "test_drift")
    rows = read_table(spark, tiny, "campaign_report").where("export_id IS NOT NULL")
    drifted = rows.withColumn("metrics", F.col("metrics").withField("clicks", F.col("metrics.clicks").cast("double")))
    rows.coalesce(1).write.parquet(f"{base}/campaign_report.parquet")
    drifted.coalesce(1).write.mode("append").parquet(f"{base}/campaign_report.parquet")
    once = reports.normalized(spark, tiny, "campaign_report")
    assert _same(reports.normalized(spark, base, "campaign_report"), once.union(once))


def test_empty_text_is_a_distinct_value(spark):
    df = spark.createDataFrame([("",), ("",), ("a",), (None,)], "v string")
    assert df.agg(approx_distinct(F.col("v"), df.schema["v"].dataType)).first()[0] == 2


def test_uniqueness_is_zero_where_every_value_repeats(spark):
    result = verify(spark.createDataFrame([(1,), (1,)], "id int"), [Constraint("unique", "id")]).first()
    assert (result.metric, result.status) == (0.0, "Failure")


def test_product_of_many_factors(spark):
    rows = spark.range(1_000_000).select(F.lit(1).alias("k"), F.when(F.col("id") % 2 == 0, 2).otherwise(0.5).cast("decimal(5,2)").alias("v"))
    small = spark.createDataFrame([(2, Decimal("0.05")), (2, Decimal("0.10")), (3, Decimal("-0.05")), (3, Decimal("0.10")), (4, None)], "k int, v decimal(5,2)")
    for parts in (1, 7):
        got = {r.k: r["product"] for r in product_decimal(rows.union(small).repartition(parts), ["k"], F.col("v")).collect()}
        assert got == {1: Decimal("1.00"), 2: Decimal("0.01"), 3: Decimal("-0.01"), 4: None}


def test_rare_and_short_words_count(spark):
    docs = spark.createDataFrame([(1, "the a zyx zyx"), (2, "the")], "doc_id int, text string")
    counts = {r.doc_id: sorted(r.features.values) for r in models.word_counts(docs, 1 << 18).collect()}
    assert counts == {1: [1.0, 1.0, 2.0], 2: [1.0]}


def test_json_schema_keeps_names_like_types(spark):
    df = spark.createDataFrame([('{"VOID": 1, "x": null, "d": 1.5, "o": {"VARIANT": "a"}}',)], "j string")
    types = {f.name: f.dataType.simpleString() for f in infer_json_schema(df, "j").fields}
    assert types == {"VOID": "bigint", "x": "string", "d": "double", "o": "struct<VARIANT:string>"}


def test_url_keys_that_differ_in_case_get_their_own_columns(spark, tiny):
    base = new_work_path(spark, "test_keys")
    pages = read_table(spark, tiny, "landing_page_report").where("expandedLandingPageView IS NOT NULL").limit(1)
    url = F.lit("https://shop.example.com/news/1?fooBar=1&foo_bar=b&n=5")
    pages.withColumn("expandedLandingPageView", F.col("expandedLandingPageView").withField("expandedFinalUrl", url)).write.parquet(f"{base}/landing_page_report.parquet")
    row = reports.url_params_columns(spark, base).first().asDict()
    assert {k: v for k, v in row.items() if k.startswith("param_")} == {"param_foo_bar": 1, "param_foo_bar_2": "b", "param_n": 5}


def test_android_devices(spark):
    agents = {
        "demo-android-wrapper/2.16.4 (Android; Acme/Model A (5G); OS 11)": ("Unknown", "Acme", "Acme/Model A"),
        "Mozilla/5.0 (Linux DemoDroidApp; U; SM-3485; en-US) Android/11.0 USERID/0": ("Unknown", "Unknown", "SM-3485"),
        "Mozilla/5.0 (Linux; Android 10; DM-2056) Chrome/106.0.2056.1 Mobile Safari/537.36": ("Phone", "Unknown", "DM-2056"),
        "demo-ipad-wrapper/4.29.9 (iPad; iPad9,3; iPadOS/11.3)": ("Tablet", "Apple", "Apple iPad"),
    }
    rows = spark.createDataFrame([(a,) for a in agents], "ua string").select("ua", classify_agent("ua").alias("c")).collect()
    assert {r.ua: (r.c.device_class, r.c.device_brand, r.c.device_name) for r in rows} == agents


def test_rows_of_large_partitions_go_to_the_same_task_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(tables, "FILE_ROWS", 100)
    rows = spark.range(0, 1_000, 1, 4).select("id", F.lit("hot").alias("account"), F.create_map(F.lit("k"), "id").alias("props"))
    placed = []
    for df in (rows, rows.orderBy(F.desc("id"))):
        sizes = df.groupBy("account").agg(F.count("*").alias("rows"))
        found = tables.divide_partitions(df, ["account"], sizes).select("id", F.spark_partition_id().alias("task")).collect()
        placed.append({r.id: r.task for r in found})
    assert placed[0] == placed[1] and len(placed[0]) == 1_000 and len(set(placed[0].values())) > 1


def test_folders_of_many_small_partitions_are_made_by_one_task_each(spark):
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = spark.range(0, 32 * tasks, 1, 4).select(F.expr("id div 4").alias("day"), (F.col("id") % 4).alias("hour"))
    sizes = rows.groupBy("day", "hour").agg(F.count("*").alias("rows"))
    placed = tables.divide_partitions(rows, ["day", "hour"], sizes).select("day", F.spark_partition_id().alias("task")).distinct()
    assert placed.count() == 8 * tasks
    one_day = rows.withColumn("day", F.lit(1)).withColumn("hour", F.monotonically_increasing_id())
    sizes = one_day.groupBy("day", "hour").agg(F.count("*").alias("rows"))
    assert tables.divide_partitions(one_day, ["day", "hour"], sizes).select(F.spark_partition_id()).distinct().count() > 1
