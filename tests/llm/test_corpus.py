"""Corpus operators against plain restatements of their rules, on small made-up texts and on a few odd ones."""

import math
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.llm import (byte_pairs, chains, contamination, conversations, language, near_duplicates, personal_data, repetition,
                         secret_scan, shared_passages, toxicity)

SCHEMA = "doc_id long, text string, `repetition` string, lang string"


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(["sun", "moon", "Star", "sea", "über", "été", "rock", "tree,", "bird", "wind"]) + str(draw.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, one very long text, blank and NULL ones."""
    base, passage = _prose(1, 200), _prose(2, 60)
    words = base.split()
    rows = {3: base, 5: base, 8: " ".join(words[:190] + ["x"] * 6), 13: passage + " " + _prose(3, 80), 21: _prose(4, 30) + "\n" + passage,
            34: None, 40: "", 41: " \n\t", 42: "two words", 43: "Two  Words", 50: _prose(5, 30_000), 51: "a b c d e f g h i j " * 20, 60: " ".join(words[5:70])}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "taken", "en") for k, v in texts.items()] + [(None, "no id", None, None)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _found(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect() if r["doc_id"] is not None}


def test_repetition(docs, texts, none):
    found = _found(repetition.repetition_rules(docs).select("doc_id", "repetition.*"), "n_words", "n_repeat_words", "longest_repeat", "kept")
    for key, text in texts.items():
        words, places = _words(text), defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        assert found[key][:2] == (len(words), len(repeated))
    assert found[51] == (200, 200, 190, False) and found[3][3] and not found[34][3]
    assert repetition.repetition_rules(none).isEmpty()


def test_repeated_lines(spark):
    texts = {1: "\nfoo\nfoo", 2: "foo\n\n\nfoo\n", 3: "foo", 4: "\n", 5: "", 6: "foo\nfoo\n\nbar\nfoo", 7: "\n\nfoo\n \n \nbar", 8: "bar\n"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = _found(repetition.repetition_rules(df).select("doc_id", "repetition.*"), "n_dup_lines")
    lines = {k: [line for line in text.split("\n") if line.strip()] for k, text in texts.items()}
    assert found == {k: len(own) - len(set(own)) for k, own in lines.items()}


def test_shared_passages(docs, texts, none):
    found = _found(shared_passages.remove_shared_passages(docs), "n_words", "n_removed", "text")
    first = {}
    for key in sorted(texts):
        words, gone = _words(texts[key]), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), key) < key:
                gone.update(range(k, k + 50))
        assert found[key] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert shared_passages.remove_shared_passages(none).isEmpty()


def test_shared_passages_of_namesakes(spark):
    copied, own, longer = _prose(11, 60), _prose(12, 60), _prose(13, 300)
    passage = " ".join(longer.split()[200:260])
    rows = [(1, copied), (1, passage), (2, copied), (2, own), (2, longer), (2, longer)]
    found = shared_passages.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = " ".join(longer.split()[:200] + longer.split()[260:])
    assert sorted((r.doc_id, r.n_removed, r.text) for r in found) == sorted(
        [(1, 0, copied), (1, 0, passage), (2, 60, ""), (2, 0, own), (2, 60, left), (2, 60, left)])


def test_near_duplicates(docs, texts, none):
    found = _found(near_duplicates.near_duplicates(docs), "component_id", "kept")
    assert {k: c for k, (c, _) in found.items() if c != k} == {5: 3, 8: 3, 43: 42}
    assert all(kept == (component == key) for key, (component, kept) in found.items())
    assert near_duplicates.near_duplicates(none).isEmpty()


def test_signature_bits_miss_no_more_links_than_bands():
    limit, unlike = near_duplicates._most_unlike(75), 0.25 * 0.75
    missed = sum(math.comb(near_duplicates.SLOTS, k) * unlike**k * (1 - unlike) ** (near_duplicates.SLOTS - k)
                 for k in range(limit + 1, near_duplicates.SLOTS + 1))
    assert missed <= (1 - 0.75**near_duplicates.BAND_SLOTS) ** near_duplicates.BANDS


def test_contamination(spark, docs, texts, none):
    items = [(1, " ".join(_words(texts[13])[5:30])), (2, "two words"), (3, None), (4, "..."), (None, "no")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = _found(contamination.find_contamination(docs, bench), "n_hit", "items", "contaminated")
    n = len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", items[0][1]))
    assert found[13] == (n, ["1"], True) and found[21] == (n, ["1"], True)
    assert found[42] == (2, ["2"], True) and found[43] == (2, ["2"], True) and found[34] == (0, [], False) and found[3] == (0, [], False)
    assert contamination.find_contamination(none, bench).isEmpty()
    assert _found(contamination.find_contamination(docs, bench.limit(0)), "n_hit")[13] == 0


def test_conversations(spark):
    turns = [(k, t, "user" if t % 2 == 0 else "assistant", f"made-up turn {t}") for k, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for t in range(n)]
    turns += [(5, 0, "user", "made-up turn 0"), (5, 1, "assistant", "another reply"), (5, 1, "assistant", "another reply"),
              (6, None, None, None), (None, 0, "user", "lost")]
    turns += [(7, t, "user", "long") for t in range(2500)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = conversations.collapse_conversations(df).collect()
    found = {r.conv_id: r for r in rows}
    assert sorted(r.conv_id for r in rows) == [2, 5, 6, 7]
    assert found[7].n_turns == 2500 and found[7].text == "<|user|>\nlong\n<|end|>\n" * 2500
    assert found[5].text == "<|user|>\nmade-up turn 0\n<|end|>\n<|assistant|>\nanother reply\n<|end|>\n" and found[2].n_turns == 4
    assert conversations.collapse_conversations(df.limit(0)).isEmpty()


def test_byte_pairs_round_trip(docs, texts, none):
    encoded = byte_pairs.encode_texts(docs).select("doc_id", "tokens.*")
    found = _found(byte_pairs.decode_ids(encoded).select("doc_id", "n_tokens", "ids", "decoded.bytes"), "n_tokens", "ids", "bytes")
    encoding = byte_pairs.load_encoding(byte_pairs.default_rank_file())
    for key, text in texts.items():
        ids = encoding.encode_ordinary(text or "")
        assert found[key] == (len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode())
    assert byte_pairs.encode_texts(none).isEmpty()
    spaces = "a" + " " * 1_500_000 + "b"  # too long a run for the library in one piece
    assert encoding.decode_bytes(byte_pairs.encode_text(encoding, spaces)) == spaces.encode()


def test_secrets(spark, none):
    # Made-up secrets.
    rows = [(1, "token=token = abcdef"), (2, "é😀PassWord : 'hunter22' api_key=abc"), (3, "AKIA" + "A" * 15 + " AKIA" + "B" * 16),
            (4, "a" * 23 + " " + "f" * 24), (5, None), (6, ""), (7, "ghp_" + "a1" * 20)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit(1)))
    spans = _found(found, "secrets")
    for key, text in rows:
        assert [tuple(s) for s in spans[key]] == sorted((m.start(), m.end(), k) for k, r in enumerate(secret_scan.RULES)
                                                         for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.min_length)
    assert _found(secret_scan.mask_secrets(found), "text")[4] == "a" * 23 + " [SECRET]"
    assert secret_scan.trigram_query("[0-9]+") == [] and secret_scan.trigram_query("AKIA[A-Z]") == [frozenset({"aki", "kia"})]
    assert secret_scan.find_secrets(none).isEmpty()


def test_languages(spark, none):
    # Made-up words of two "languages", told apart by their letters.
    rows = [(k, " ".join(random.Random(k).choice(["kla", "oko", "lak"] if k % 2 else ["thi", "ing", "het"]) for _ in range(30)), "x" if k % 2 else "y") for k in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(df.where("doc_id < 40"))
    odd = spark.createDataFrame([(100, None, None), (101, "12 !", None)], df.schema)
    found = _found(language.identify_languages(df.where("doc_id >= 40").union(odd), model).select("doc_id", F.col("language.lang").alias("l")), "l")
    assert found == {k: ("x" if k % 2 else "y") for k in range(40, 60)} | {100: "und", 101: "und"}
    assert language.identify_languages(none, language.train_language_model(none)).isEmpty()


def test_toxicity(spark, none):
    # Made-up texts; "grumph" stands for an insult.
    rows = [(k, _prose(k, 40) + (" grumph " if k % 4 == 0 else " ") + _prose(-k, 20), int(k % 4 == 0)) for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(df.drop("toxic"), df.where("doc_id < 300").select("doc_id", "toxic"))
    found = _found(toxicity.score_toxicity(df.where("doc_id >= 300").drop("toxic"), model).select("doc_id", "toxicity.*"), "score", "spans")
    assert all((score >= 0.7) == (k % 4 == 0) and len(spans) == int(k % 4 == 0) for k, (score, spans) in found.items())
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= s <= 1 for s in _found(toxicity.score_toxicity(odd, model).select("doc_id", "toxicity.score"), "score").values())
    assert toxicity.score_toxicity(none, toxicity.train_toxicity_model(none, none.withColumn("toxic", F.lit(1)))).isEmpty()


def test_toxicity_sample_has_one_mix(spark):
    known = spark.range(20_000).select("id", (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    labels = [r.toxic for r in toxicity._sample(known, {0: 18_000, 1: 2_000}, 1_000, 2_000).orderBy("place").collect()]
    third = len(labels) // 3
    assert 2_700 < len(labels) < 3_300
    assert all(0.27 < sum(labels[at : at + third]) / third < 0.4 for at in (0, third, 2 * third))


def test_chain_marginals():
    draw = np.random.default_rng(0)
    scores, moves, start = draw.normal(size=5) * 2, np.array([[0.9, 0.1], [0.3, 0.7]]), np.array([0.8, 0.2])
    paths = np.array(np.meshgrid(*[[0, 1]] * 5)).reshape(5, -1).T
    weight = np.array([start[p[0]] * np.prod(moves[p[:-1], p[1:]]) * np.exp(scores @ p) for p in paths])
    found, _ = chains.marginals(scores, np.array([True] + [False] * 4), moves, start)
    assert np.allclose(found, (paths * weight[:, None]).sum(axis=0) / weight.sum())


def test_personal_data(spark, none):
    # Made-up contacts.
    text = "é Call +1 (243) 555-5526 or mail a.b@mail.example.com. Again: (243) 555-5526. Card 4111 1111 1111 1111, host 10.0.0.1, not 300.1.1.1"
    df = spark.createDataFrame([(1, text), (2, None), (3, "no numbers"), (4, "only 555-5526")], "doc_id long, text string")
    spans = _found(personal_data.find_personal_data(df, personal_data.train_mention_model(df)).select("doc_id", "personal.spans"), "spans")
    found = [(text[s.start : s.end], personal_data.KINDS[s.kind]) for s in spans[1]]
    assert [f for f in found if f[1] != "mention"] == [("+1 (243) 555-5526", "phone"), ("a.b@mail.example.com", "email"),
                                                       ("4111 1111 1111 1111", "card"), ("10.0.0.1", "ip")]
    assert ("555-5526", "mention") in found and not spans[2] and not spans[3] and not spans[4]
    assert personal_data.find_personal_data(none, personal_data.train_mention_model(none)).isEmpty()


def test_large_group_of_near_copies_loses_no_link(spark, monkeypatch):
    """Copies of one made-up text with many words replaced, so that only some pairs are similar enough."""
    base, draw = _prose(70, 120).split(), random.Random(7)
    texts = {}
    for key in range(300):
        words = list(base)
        for at in draw.sample(range(len(words)), draw.choice([1, 2, 3, 4, 5])):
            words[at] = f"new{key}-{at}"
        texts[key] = words
    sets = {k: {tuple(w.lower() for w in words[j : j + 5]) for j in range(len(words) - 4)} for k, words in texts.items()}
    least = {k: k for k in texts}

    def root(k):
        while least[k] != k:
            k = least[k]
        return k

    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                least[max(x, y)] = min(x, y)
    df = spark.createDataFrame([(k, " ".join(words)) for k, words in texts.items()], "doc_id long, text string")
    assert len({root(k) for k in texts}) > 3
    for enough, rare in ((0, 10**9), (16, 200)):  # with as many rounds as there can be, and with few
        monkeypatch.setattr(near_duplicates, "ENOUGH", enough)
        monkeypatch.setattr(near_duplicates, "RARE", rare)
        assert _found(near_duplicates.near_duplicates(df), "component_id") == {k: root(k) for k in texts}


def test_a_million_punctuation_characters_take_no_time():
    # Made-up text.
    text = "mail a.b@mail.example.com " + "1" + "-" * 1_000_000 + " " + "." * 1_000_000 + "2"
    start = time.perf_counter()
    nodes = personal_data._nodes(text, personal_data.full_forms(text))
    assert [text[a:b] for a, b in nodes[0]] == ["a.b@mail.example.com", "1", "2"] and time.perf_counter() - start < 5
