"""From raw documents to training tokens, in stages that are written and read again.

Each stage takes what the one before it kept.  Documents with too much
repetition, near copies and documents with benchmark passages are left out;
secrets are masked; the rest is encoded.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.byte_pairs import decode_ids, encode_texts
from adtrail.llm.contamination import find_contamination
from adtrail.llm.namesakes import tell_namesakes
from adtrail.llm.near_duplicates import near_duplicates
from adtrail.llm.repetition import repetition_rules
from adtrail.llm.secret_scan import find_secrets, mask_secrets
from adtrail.operators.components import checkpointed
from adtrail.session import new_work_path
from adtrail.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    verdict = _unused(docs, "repetition")
    return repetition_rules(docs, name=verdict).where(F.col(verdict)["kept"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that of smallest id, and one row of each repeated document.

    Documents without an id, and those that share one with another text, come
    after all others: they are numbered by a hash, from 2**62.
    """
    key, twin = _unused(docs, "key"), _unused(docs, "twin")
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    number = F.when(F.col("doc_id").isNotNull() & (F.col(twin) == 0), F.col("doc_id").cast("long")).otherwise(hashed)
    keyed = tell_namesakes(docs, "doc_id", "text", twin).withColumn(key, number)
    found = near_duplicates(keyed, id_column=key).groupBy(key).agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
    decided = checkpointed(found.where("NOT kept OR rows > 1").select(key, "kept"))
    left = keyed.join(decided.select(key), key, "left_anti")
    repeated = decided.where("kept").select(key)
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    return left.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    # Structs compare equal where both have NULL, so documents without an id meet their decisions too.
    key = _unused(docs, "key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("content")))
    found = find_contamination(keyed, read_table(spark, tables_dir, "benchmark"), id_column=key)
    return keyed.join(found.where("contaminated").select(key).distinct(), key, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked and their lengths brought up to date."""
    spans = _unused(docs, "secrets")
    masked = mask_secrets(find_secrets(docs, name=spans), secrets=spans)
    if "n_chars" in docs.columns:
        changed = F.when(F.size(spans) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", changed)
    return masked.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    encoded = encode_texts(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "tokens.*")
    exact = F.col("decoded.bytes") == F.col("text").cast("binary")
    return decode_ids(encoded).select("doc_id", "n_tokens", "ids", exact.alias("exact"))


STAGES = [
    ("repetition", drop_repetitive),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each stage's rows stay in the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    base = new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
