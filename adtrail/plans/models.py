"""Clustering and topic-model jobs on MLlib.

Fits use fixed seeds and the table's own partitioning, cache their features
while iterating, and return per-row results joined with small per-cluster or
per-topic tables (k rows).
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.sources.libsvm import dense_features, parse_libsvm, sparse_features
from adtrail.sources.tables import read_table

SEED = 1


def read_libsvm(spark: SparkSession, tables_dir: str, table: str = "cluster_points") -> DataFrame:
    """Labelled sparse vectors of LIBSVM lines, with the table-wide feature count."""
    return parse_libsvm(read_table(spark, tables_dir, table))


def _points(spark: SparkSession, tables_dir: str, table: str = "cluster_points") -> DataFrame:
    return dense_features(read_libsvm(spark, tables_dir, table)).select("line_id", "label", "features").cache()


def _assignments(model, points: DataFrame) -> DataFrame:
    spark = points.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    pred = model.transform(points).select("line_id", F.col("prediction").cast("int").alias("cluster"))
    return pred.join(F.broadcast(centres), "cluster").select("line_id", "cluster", "centre")


def ml_kmeans(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Two-cluster k-means of the feature points: each point's cluster and centre."""
    points = _points(spark, tables_dir)
    model = KMeans(k=k, seed=SEED, maxIter=100, tol=1e-9, distanceMeasure="euclidean").fit(points)
    return _assignments(model, points)


def ml_bisecting_kmeans(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Two-cluster divisive (bisecting) k-means of the feature points: each point's cluster and centre."""
    points = _points(spark, tables_dir)
    model = BisectingKMeans(k=k, seed=SEED, maxIter=100).fit(points)
    return _assignments(model, points)


def silhouette(points: DataFrame, cluster_col: str, features_col: str = "features") -> DataFrame:
    """Squared-Euclidean silhouette of the clustering given by ``cluster_col``, and the point count."""
    evaluator = ClusteringEvaluator(
        predictionCol=cluster_col, featuresCol=features_col, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    value = evaluator.evaluate(points)
    n = points.count()
    return points.sparkSession.createDataFrame([(float(value), int(n))], "silhouette double, points bigint")


def ml_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the clustering that the point labels define."""
    points = _points(spark, tables_dir).withColumn("cluster", F.col("label"))
    return silhouette(points, "cluster")


def ml_silhouette_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the shared embeddings grouped by their label."""
    emb = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    points = emb.select(
        array_to_vector(F.col("embedding").cast("array<double>")).alias("features"),
        F.col("label").cast("double").alias("cluster"),
    ).cache()
    return silhouette(points, "cluster")


def ml_gaussian_mixture(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Two-component Gaussian mixture of the feature points: weight, mean and covariance per component."""
    points = _points(spark, tables_dir)
    model = GaussianMixture(k=k, seed=SEED).fit(points)
    gaussians = model.gaussians
    rows = [
        (i, float(w), [float(v) for v in g.mean], [[float(v) for v in r] for r in g.cov.toArray()])
        for i, (w, g) in enumerate(zip(model.weights, gaussians))
    ]
    return spark.createDataFrame(
        rows, "component int, weight double, mean array<double>, covariance array<array<double>>"
    )


def _lda_model(spark: SparkSession, tables_dir: str, k: int = 10, max_iter: int = 10):
    docs = sparse_features(read_libsvm(spark, tables_dir, "term_counts")).select("line_id", "label", "features")
    model = LDA(k=k, maxIter=max_iter, seed=SEED).fit(docs)
    return model, docs


def ml_lda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-topic LDA of the term-count documents: each document's topic mixture."""
    model, docs = _lda_model(spark, tables_dir)
    return model.transform(docs).select(
        "line_id", "label", vector_to_array("topicDistribution").alias("topic_distribution")
    )


def ml_lda_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood and log-perplexity bounds of the ten-topic LDA model on its documents."""
    model, docs = _lda_model(spark, tables_dir)
    return spark.createDataFrame(
        [(float(model.logLikelihood(docs)), float(model.logPerplexity(docs)), int(docs.count()))],
        "log_likelihood double, log_perplexity double, documents bigint",
    )


def ml_lda_top_terms(spark: SparkSession, tables_dir: str, terms: int = 3) -> DataFrame:
    """The heaviest terms of each LDA topic, with their weights."""
    model, _ = _lda_model(spark, tables_dir)
    topics = model.describeTopics(terms)
    return topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"),
    ).select(
        "topic", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.termIndices").cast("int").alias("term_index"), F.col("t.termWeights").alias("weight"),
    )


def ml_lda_documents(spark: SparkSession, tables_dir: str, k: int = 10, buckets: int = 1 << 18) -> DataFrame:
    """Topics of the shared prose documents: counts of all words of each document, then a ten-topic LDA.

    Words are hashed into ``buckets`` features, so every word counts, however
    rare or short, and the model's size doesn't grow with the vocabulary.
    """
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull()).select("doc_id", "text")
    counts = word_counts(docs, buckets)
    model = LDA(k=k, maxIter=10, seed=SEED).fit(counts)
    return model.transform(counts).select("doc_id", vector_to_array("topicDistribution").alias("topic_distribution"))


def word_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with sparse ``features`` that count every run of letters and digits in ``text``, in lower case."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1).transform(docs)
    return HashingTF(inputCol="words", outputCol="features", numFeatures=buckets).transform(words).drop("words")
