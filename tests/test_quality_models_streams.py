import datetime as dt

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from adtrail.operators.quality import (
    MetricsRepository, daily_sizes, histogram, profile, rate_of_change, type_counts, verify,
)
from adtrail.plans import models, quality
from adtrail.session import new_work_path

ORDER_ROWS = [  # made-up orders: (id, label, amount, status)
    (11, "blue kettle", 12.5, "PENDING"), (12, "lamp", -1.0, "CONFIRMED"), (13, "desk", 80.0, "CONFIRMED"),
    (13, "desk", 80.0, "CONFIRMED"), (14, "rug", 45.25, "DELETED"), (15, "vase", 7.0, "CONFIRMED"),
]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id int, label string, amount double, status string")


def test_verify_fixture(spark):
    out = verify(_orders(spark, ORDER_ROWS), quality.order_checks(5)).collect()
    assert [r.status for r in out] == ["Failure", "Success", "Failure", "Failure", "Success", "Failure", "Failure"]
    assert [r.metric for r in out][:3] == [6.0, 1.0, pytest.approx(4 / 6)]
    assert out[3].metric is None and out[5].metric == pytest.approx(5 / 6) and out[6].metric == 80.0
    assert {r.check_status for r in out} == {"Error"}


def test_verify_empty_table_fails(spark):
    out = verify(_orders(spark, []), quality.order_checks(0)).collect()
    assert [r.status for r in out][1] == "Failure" and out[0].status == "Success"


def test_profile_and_types_fixture(spark):
    df = _orders(spark, ORDER_ROWS)
    prof = {r.column_name: r for r in profile(df).collect()}
    assert prof["order_id"].completeness == 1.0 and prof["order_id"].distinct_estimate == 5
    assert (prof["order_id"].minimum, prof["order_id"].maximum) == (11.0, 15.0)
    assert prof["label"].minimum is None
    kinds = {(r.column_name, r.value_type): r.rows for r in type_counts(df).collect()}
    assert kinds[("label", "String")] == 6 and kinds[("label", "Integral")] == 0
    hist = {(r.column_name, r.value): r.ratio for r in histogram(df).collect()}
    assert hist[("status", "CONFIRMED")] == pytest.approx(4 / 6)


def test_size_history_and_anomaly(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [(r + (d1,)) for r in ORDER_ROWS] + [(r + (d2,)) for r in ORDER_ROWS + [ORDER_ROWS[-1]] * 8]
    df = spark.createDataFrame(rows, "order_id int, label string, amount double, status string, batch_date date")
    repo = MetricsRepository(spark, new_work_path(spark, "test_metrics"))
    repo.save(daily_sizes(df, "batch_date"))
    repo.save(daily_sizes(df.where(F.col("batch_date") == d2), "batch_date"))
    hist = repo.history("Size").orderBy("dataset_date").collect()
    assert [(r.value, r.dataset_date) for r in hist] == [(6.0, 1704067200000), (14.0, 1704153600000)]
    rate = rate_of_change(repo.history("Size")).orderBy("dataset_date").collect()
    assert [r.status for r in rate] == ["Success", "Warning"]


def test_silhouette_fixture(spark):
    pts = [((v, v, v), 0.0) for v in (0.0, 0.1, 0.2)] + [((v, v, v), 1.0) for v in (9.0, 9.1, 9.2)]
    df = spark.createDataFrame([(list(p), c) for p, c in pts], "f array<double>, cluster double")
    df = df.select(array_to_vector("f").alias("features"), "cluster")
    assert models.silhouette(df, "cluster").first().silhouette == pytest.approx(0.999753, abs=1e-6)


@pytest.mark.parametrize("fit", ["ml_kmeans", "ml_bisecting_kmeans"])
def test_cluster_laws(spark, small, fit):
    import numpy as np

    out = getattr(models, fit)(spark, small).collect()
    pts = {r.line_id: r for r in models.read_libsvm(spark, small).collect()}

    def dense(r):
        v = np.zeros(r.num_features)
        v[r.indices] = r.values
        return v

    assert len(out) == len(pts) and {r.cluster for r in out} == {0, 1}
    centres = {r.cluster: np.array(r.centre) for r in out}
    for c, centre in centres.items():
        members = np.array([dense(pts[r.line_id]) for r in out if r.cluster == c])
        assert np.linalg.norm(members.mean(axis=0) - centre) <= 1e-4 * (np.linalg.norm(centre) + 1)
    for r in out:
        x = dense(pts[r.line_id])
        own = ((x - centres[r.cluster]) ** 2).sum()
        other = ((x - centres[1 - r.cluster]) ** 2).sum()
        assert own <= other + 1e-6


def test_libsvm_bad_line_fails(spark):
    lines = spark.createDataFrame([(1, "1 1:0.5 3:2"), (2, "x 1:2")], "line_id bigint, line string")
    from adtrail.sources.libsvm import parse_libsvm

    with pytest.raises(Exception):
        parse_libsvm(lines).collect()
    ok = parse_libsvm(lines.where("line_id = 1")).first()
    assert (ok.num_features, ok.indices, ok.values) == (3, [0, 2], [0.5, 2.0])


def test_lda_mixtures(spark, tiny):
    mix = models.ml_lda(spark, tiny).collect()
    assert all(abs(sum(r.topic_distribution) - 1) < 1e-6 and len(r.topic_distribution) == 10 for r in mix)
    top = models.ml_lda_top_terms(spark, tiny).collect()
    assert len(top) == 30
    scores = models.ml_lda_scores(spark, tiny).first()
    assert scores.log_likelihood < 0 and scores.log_perplexity > 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_suggestions_follow_the_profile(spark):
    from adtrail.operators.quality import suggest_constraints

    rows = [(i, "CONFIRMED" if i % 5 else "PENDING", float(i), "12" if i % 2 else None) for i in range(1, 41)]
    rows.append((41, "RARE", 3.0, "7"))
    df = spark.createDataFrame(rows, "order_id int, status string, amount double, code string")
    got = {(r.column_name, r.rule) for r in suggest_constraints(df).collect()}
    assert ("order_id", "CompleteIfComplete") in got and ("amount", "NonNegativeNumbers") in got
    assert ("code", "RetainCompleteness") in got and ("code", "RetainType") in got
    assert ("status", "CategoricalRange") in got and ("status", "FractionalCategoricalRange") in got
