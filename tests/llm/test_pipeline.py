"""The stages from raw documents to tokens, and repeated rows in the operators, on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtrail.llm import contamination, near_duplicates, repetition, secret_scan, shared_passages
from adtrail.llm.byte_pairs import default_rank_file, load_encoding
from adtrail.session import new_work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, secrets string"


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(['sun', 'moon', 'sea', 'été', 'rock'])}{draw.randint(0, 400)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents, one for each way in which a stage may decide, and a benchmark of one item."""
    item = _prose(1, 30)
    texts = {
        1: _prose(2, 100), 2: _prose(2, 100) + " end", 3: "again and again it says the same old thing " * 20, 4: "too short",
        5: f"{_prose(3, 40)} {item} {_prose(4, 40)}", 6: f"{_prose(5, 40)} token = abcdef123 {_prose(6, 40)}", 7: None, 8: "", 9: _prose(7, 100),
    }
    path = new_work_path(spark, "test_pipeline")
    rows = [(k, t, "en", None, None if t is None else len(t), "taken") for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_stages_decide_and_keep_columns(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        docs = docs.checkpoint()
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{1, 2, 5, 6, 9}, {1, 5, 6, 9}, {1, 6, 9}, {1, 6, 9}]
    masked = {r.doc_id: r for r in docs.collect()}
    assert "abcdef123" not in masked[6].text and masked[6].n_chars == len(masked[6].text) and masked[6].secrets == "taken"
    assert masked[1].text == texts[1]


def test_documents_without_an_id_and_repeated_ones(spark, folder):
    path, texts = folder
    near, alone, other = texts[1], _prose(20, 100), _prose(21, 100)
    rows = [(None, texts[5]), (None, texts[9]), (5, texts[5]), (5, texts[9])]
    docs = spark.createDataFrame([(k, t, "en", None, len(t), None) for k, t in rows], SCHEMA)
    assert sorted(map(repr, ((r.doc_id, r.text) for r in corpus_pipeline.drop_contaminated(spark, docs, path).collect()))) == sorted(
        map(repr, [(None, texts[9]), (5, texts[9])]))

    rows = [(1, near), (None, near), (None, near + " end"), (None, alone), (None, alone), (None, alone + " end"),
            (7, other), (7, other), (8, other), (3, near + " end"), (3, texts[9]), (3, texts[9])]
    docs = spark.createDataFrame([(k, t, "en", None, len(t), None) for k, t in rows], SCHEMA)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, path).collect()]
    assert len(left) == 4 and {(1, near), (7, other), (3, texts[9])} < set(left)
    assert {k for k, t in left if t.startswith(alone)} == {None}


def test_whole_run(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert set(found) == {1, 6, 9} and all(r.exact for r in found.values())
    assert found[9].n_tokens == len(load_encoding(default_rank_file()).encode_ordinary(texts[9]))


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).isEmpty()


def test_repeated_rows_get_equal_results(spark, folder):
    path, _ = folder
    once = spark.read.parquet(f"{path}/documents.parquet")
    bench = spark.read.parquet(f"{path}/benchmark.parquet")
    operators = {
        "repetition": lambda d: repetition.repetition_rules(d).select("doc_id", F.to_json("repetition").alias("found")),
        "shared_passages": shared_passages.remove_shared_passages,
        "near_duplicates": near_duplicates.near_duplicates,
        "contamination": lambda d: contamination.find_contamination(d, bench).select("doc_id", "n_hit", "contaminated"),
        "secrets": lambda d: secret_scan.find_secrets(d).select("doc_id", F.to_json("secrets").alias("found")),
    }
    for name, apply in operators.items():
        expected = sorted(map(repr, apply(once).collect()))
        assert sorted(map(repr, apply(once.union(once)).collect())) == sorted(expected * 2), name
