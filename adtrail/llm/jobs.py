"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import (byte_pairs, contamination, conversations, filter_audit, language, near_duplicates, personal_data, repetition,
                         secret_scan, shared_passages, toxicity, web_archives)
from adtrail.operators.components import checkpointed
from adtrail.session import new_work_path
from adtrail.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def _draw(parts: int) -> Column:
    """A stable part of each document, from 0, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _span_columns(spans: str, kinds: Sequence[str], base: int, place: str) -> list[Column]:
    """Counts of the first ``base`` kinds, the digest of their spans, and all spans as text."""
    def written(kept: Column) -> Column:
        names = F.array(*map(F.lit, kinds))
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", names[s[place]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s[place].alias(place), s["end"].alias("end"))))
    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s[place] == kind)).cast("long").alias(f"n_{kinds[kind]}")

    return [*map(count, range(base)), F.sha2(written(F.filter(ordered, lambda s: s[place] < base)), 256).alias("base_sha256"), written(ordered).alias("spans")]


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and the verdict on every document."""
    return repetition.repetition_rules(_texts(spark, tables_dir)).select("doc_id", "repetition.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them."""
    texts, held_out = _texts(spark, tables_dir), _draw(3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(texts, labels)
    return toxicity.score_toxicity(texts, model).select(
        "doc_id", held_out.alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"),
        F.size("toxicity.spans").alias("n_toxic_words"))


def document_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds, as a digest."""
    return shared_passages.remove_shared_passages(_texts(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_texts(spark, tables_dir))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that the benchmark holds too, and the items that they are from."""
    found = contamination.find_contamination(_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def training_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer log repeats, rendered for training, one row each."""
    return conversations.collapse_conversations(read_table(spark, tables_dir, "conversations"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    encoded = byte_pairs.encode_texts(_texts(spark, tables_dir)).select("doc_id", "tokens.*")
    return byte_pairs.decode_ids(encoded).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                                 F.sha2("decoded.bytes", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest and places."""
    found = secret_scan.find_secrets(_texts(spark, tables_dir))
    return found.select("doc_id", *_span_columns("secrets", [r.kind for r in secret_scan.RULES], len(secret_scan.BASE_RULES), "rule"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    documents, held_out = read_table(spark, tables_dir, "documents"), _draw(5) == 0
    model = language.train_language_model(documents.where(~held_out))
    return language.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest and places."""
    texts = _texts(spark, tables_dir)
    found = personal_data.find_personal_data(texts, personal_data.train_mention_model(texts)).select("doc_id", F.col("personal.spans").alias("found"))
    return found.select("doc_id", *_span_columns("found", personal_data.KINDS, len(personal_data.KINDS) - 1, "kind"))


def corpus_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each source in every order, good and toxic documents among it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    labels = read_table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = checkpointed(filter_audit.document_failures(documents).join(labels, "id", "left"))
    return filter_audit.audit_filters(filter_audit.mark_copies(judged), "ABCDE", "source", ["good", "toxic"])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read the archives back and list what they hold."""
    path = new_work_path(spark, "web_archives")
    web_archives.write_archives(read_table(spark, tables_dir, "pages"), path)
    found = web_archives.read_archives(spark, path, payloads=False).where("fault IS NULL")

    def page(name: str) -> Column:
        return F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                        page("refers_to").alias("refers_to"))
