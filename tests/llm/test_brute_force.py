"""Contamination, collapsed conversations, languages and trigram queries against brute force, on random made-up rows."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adtrail.llm import contamination, conversations, language, secret_scan


def _benchmark_words(text):
    folded = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def test_contamination_of_spliced_texts(spark):
    draw = random.Random(5)
    vocabulary = ["Ab", "b", "é", "Éa", "7", "c-d", "x", "yy", "Z"]
    items = {f"i{k}": " ".join(draw.choices(vocabulary, k=draw.choice([1, 4, 12, 13, 14, 40]))) for k in range(30)}
    texts = {}
    for key in range(150):
        parts = []
        for _ in range(draw.randint(0, 6)):
            source = draw.choice(list(items.values())).split()
            start = draw.randrange(len(source))
            parts += source[start : start + draw.randint(1, 30)] + draw.choices(vocabulary + ["own"], k=draw.randint(0, 40))
        texts[key] = draw.choice([" ", "\n", ", "]).join(parts)
    rows = contamination.find_contamination(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                            spark.createDataFrame(list(items.items()), "item_id string, text string")).collect()
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows}
    for key, text in texts.items():
        words, hit, held = _benchmark_words(text), set(), set()
        for item, item_text in items.items():
            wanted = _benchmark_words(item_text)
            size = min(13, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)}
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    held.add(item)
        assert found[key] == (len(words), len(hit), sorted(held), 0 < len(hit) and 20 * len(hit) >= len(words)), key


def test_collapsed_conversations_of_random_turns(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 3)  # so that short conversations span several blocks
    draw = random.Random(6)
    logs = {}
    for key in range(200):
        turns = list(logs[draw.randrange(key)]) if key and draw.random() < 0.7 else []
        turns = sorted(turns, key=lambda t: t[0])[: draw.randint(0, 8)]
        for number in range(len(turns), len(turns) + draw.randint(not turns, 2)):
            turns.append((number, draw.choice(["user", "assistant"]), draw.choice(["yes", "no", ""])))
        logs[key] = set(turns)
    rows = [(key, *turn) for key, turns in logs.items() for turn in turns for _ in range(draw.choice([1, 1, 2]))]
    found = {r.conv_id: (r.n_turns, r.text) for r in conversations.collapse_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}

    def superseded(key):
        own, last = logs[key], max(t[0] for t in logs[key])
        return any({t for t in other if t[0] <= last} == own and (len(other) > len(own) or name < key) for name, other in logs.items() if name != key)

    kept = {key for key in logs if not superseded(key)}
    assert 20 < len(kept) < 180
    assert found == {key: (len(logs[key]), "".join(f"<|{role}|>\n{text}\n<|end|>\n" for _, role, text in sorted(logs[key]))) for key in kept}


def test_language_scores_and_ties(spark):
    draw = random.Random(7)
    known = [(k, "".join(draw.choices("abcé " if k % 3 else "cdeß ", k=draw.randint(0, 30))), ["p", "q", "r"][k % 3]) for k in range(90)]
    model = language.train_language_model(spark.createDataFrame(known, "doc_id long, text string, lang string"))

    def grams(text):
        codes, _ = language._characters(pa.array([text]))
        return [bucket for _, found in language._buckets(codes) for bucket in found.tolist()]

    counts = {name: Counter(b for _, text, lang in known if lang == name for b in grams(text)) for name in "pqr"}
    texts = {100 + k: "".join(draw.choices("abcdeéß 1", k=draw.randint(0, 12))) for k in range(120)} | {300: "long é " * 50_000, 301: "a", 302: "a"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(2)
    found = {r.doc_id: (r.lang, r.score) for r in language.identify_languages(df, model).select("doc_id", "language.*").collect()}
    for key, text in texts.items():
        if not any(c.isalpha() for c in text):
            assert found[key] == ("und", 0)
            continue
        logs = np.array([math.log(1 / 3) + sum(n * math.log((own[b] + 0.5) / (own.total() + 0.5 * language.BUCKETS)) for b, n in Counter(grams(text)).items())
                         for own in counts.values()])
        odds = np.exp(logs - logs.max())
        assert math.isclose(found[key][1], odds.max() / odds.sum(), rel_tol=1e-6), key
        assert odds["pqr".index(found[key][0])] > 1 - 1e-6
    assert found[301] == found[302] == ("p", found[301][1])  # no n-gram at all: the first of three equal languages


def test_candidates_hold_all_trigrams_of_an_alternative(spark):
    rules = [secret_scan.SecretRule("one", "(?i:token|pass(word|key))[0-9]+"), secret_scan.SecretRule("other", r"a-\.b_[0-9]"),
             secret_scan.SecretRule("long", "".join(chr(0x4E00 + k) for k in range(90)))]
    draw = random.Random(8)
    pieces = ["tok", "oke", "ken", "TOKEN", "pass", "word", "passw", "sswor", "Key", "sskey", "a-.", "-.b_", ".b_", " ", rules[2].pattern, rules[2].pattern[:70]]
    texts = {k: "".join(draw.choices(pieces, k=draw.randint(0, 8))) for k in range(300)}
    df = spark.createDataFrame(list(texts.items()), "key long, text string")
    found = {r.key: set(r.kinds) for r in secret_scan._candidates(df.union(df), rules).collect()}
    for key, text in texts.items():
        held = {text.lower()[k : k + 3] for k in range(len(text) - 2)}
        wanted = {rule.kind for rule in rules if any(set(sorted(s)[:63]) <= held for s in secret_scan.trigram_query(rule.pattern))}
        assert found.get(key, set()) == wanted, text


def test_rules_without_fixed_strings_search_every_text(spark):
    df = spark.createDataFrame([(1, "a 1234 b"), (2, None)], "doc_id long, text string")
    found = secret_scan.find_secrets(df, rules=[secret_scan.SecretRule("digits", "[0-9]+", 0, 4)])
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in found.select("doc_id", F.col("secrets")).collect()} == {1: [(2, 6, 0)], 2: []}
