"""Toxic spans by a linear-chain conditional random field, and toxicity of whole texts.

Labels exist for texts, not for words.  Words that toxic training texts hold
far more often than others are taken as labelled toxic there, and all other
words as clean.  The chain learns from those labels which words, beginnings and
endings of words are toxic and how toxic words follow one another.  Its
marginals, summed up over a text, give the text's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.chains import marginals
from adtrail.llm.rows import with_result
from adtrail.llm.texthash import ALPHANUMERIC, Words, mix, slices

#: Buckets that features are hashed into, and bytes of a word's beginning and ending that are features.
BUCKETS, AFFIX = 1 << 18, 6

FIELDS = T.StructType([
    T.StructField("score", T.DoubleType(), False),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType(), False), T.StructField("end", T.LongType(), False)]), False), False),
])


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights, weights of moves between clean (0) and toxic (1) words, of first words, and of text summaries."""

    weights: np.ndarray
    moves: np.ndarray
    start: np.ndarray
    summary: np.ndarray


def _features(words: Words) -> list[np.ndarray]:
    """Buckets of each word, its beginning and its ending."""
    length = words.ends - words.starts
    head = words.byte_hashes(words.starts, words.starts + np.minimum(length, AFFIX))
    tail = words.byte_hashes(words.ends - np.minimum(length, AFFIX), words.ends)
    return [(mix(h + np.uint64(k)) >> np.uint64(46)).astype(np.int32) for k, h in enumerate((words.hashes, head, tail))]


def _firsts(words: Words) -> np.ndarray:
    first = np.zeros(len(words), bool)
    first[words.bounds[:-1][words.counts > 0]] = True
    return first


def _summaries(toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text: a constant, log-odds that any word is toxic, and the logs of toxic and of all words."""
    clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(toxic, 1 - 1e-9)))])
    total = np.concatenate([[0.0], np.cumsum(toxic)])
    none = np.minimum(clean[bounds[1:]] - clean[bounds[:-1]], -1e-9)
    count = total[bounds[1:]] - total[bounds[:-1]]
    return np.stack([np.ones(len(none)), np.clip(np.log(-np.expm1(none)) - none, -12, 12),
                     np.log(np.maximum(count, 0) + 0.01), np.log1p(np.diff(bounds))], axis=1)


def _regression(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + penalty * w)
    return w


def _sample(labels: DataFrame, sizes: dict[int, int], max_toxic: int, max_clean: int) -> DataFrame:
    """About ``max_toxic`` toxic and ``max_clean`` other ids of ``labels``, with a number to order them by.

    Each class is cut at its own share of the hashed ids, so another hash has to
    put them in order; then the sample has the same mix throughout.
    """
    share = F.when(F.col("toxic") == 1, max_toxic / max(sizes.get(1, 0), 1)).otherwise(max_clean / max(sizes.get(0, 0), 1))
    return labels.where(F.xxhash64("id") / 2.0**64 + 0.5 < share).withColumn("place", F.xxhash64("id", F.lit("order")))


def train_toxicity_model(texts: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", id_column: str = "doc_id",
                         max_toxic: int = 2_000, max_clean: int = 4_000, max_length: int = 20_000, epochs: int = 4) -> ToxicityModel:
    """Fit the chain and the summary to about ``max_toxic`` toxic and ``max_clean`` other labelled texts at most.

    The sample is drawn from ``labels``, and only its texts are fetched.  They
    are those whose hashed ids are smallest, so the sample is the same in every
    run; texts of over ``max_length`` characters are left out of it.  A third of
    it only serves to weigh the summaries.  Rows without a label, an id or a
    text are left out, and one label of each id counts.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(toxic).cast("int").alias("toxic")).groupBy("id").agg(F.max("toxic").alias("toxic"))
    known = known.where("id IS NOT NULL AND toxic IS NOT NULL")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = F.broadcast(_sample(known, sizes, max_toxic, max_clean))  # some thousand ids, whatever the size of the corpus
    fetched = texts.where(F.length(text) <= max_length).select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(drawn, "id")
    sample = fetched.orderBy("place", "text").select("toxic", "text").toArrow()
    # The sample holds this many times more toxic texts for each clean one than the corpus does.
    clean_share, toxic_share = (min(1, most / max(sizes.get(k, 0), 1)) for k, most in ((0, max_clean), (1, max_toxic)))
    surplus = toxic_share / clean_share

    parts = []
    for part in slices(sample.to_batches()):
        words = Words(part.column("text"), ALPHANUMERIC, fold=True)
        parts.append((part.column("toxic").to_numpy().astype(bool), words.bounds, words.hashes, _features(words), _firsts(words)))
    fitting, weighing = parts[: -(-2 * len(parts) // 3)], parts[-(-2 * len(parts) // 3) :] or parts

    # Texts that hold each word, toxic ones and all.
    held, held_toxic = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for labels, bounds, hashes, *_ in fitting:
        rows = np.repeat(np.arange(len(labels)), np.diff(bounds))
        once = np.unique(mix(hashes + rows.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)), return_index=True)[1]
        held.append(hashes[once])
        held_toxic.append(labels[rows[once]])
    kinds, place, everywhere = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    in_toxic = np.bincount(place, np.concatenate(held_toxic), minlength=len(kinds))
    rate = sum(y.sum() for y, *_ in fitting) / max(sum(len(y) for y, *_ in fitting), 1)
    expected = rate * everywhere
    mostly_toxic = in_toxic >= 0.6 * (in_toxic + surplus * (everywhere - in_toxic))
    telling = kinds[(in_toxic >= 3) & mostly_toxic & (in_toxic - expected > 4 * np.sqrt(expected * (1 - rate) + 0.1))]

    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6)
    moves, start = np.array([[0.98, 0.02], [0.8, 0.2]]), np.array([0.98, 0.02])
    for _ in range(epochs):
        observed, expected_moves = np.ones((2, 2)), np.ones((2, 2))
        for labels, bounds, hashes, features, first in fitting:
            truth = np.isin(hashes, telling) & np.repeat(labels, np.diff(bounds))
            found, moved = marginals(sum(weights[f] for f in features), first, moves, start)
            slope = sum(np.bincount(f, found - truth, minlength=BUCKETS) for f in features) + 0.01 * weights
            seen += slope**2
            weights -= slope / np.sqrt(seen)
            inside = ~first[1:]
            observed += np.bincount(truth[:-1][inside] * 2 + truth[1:][inside], minlength=4).reshape(2, 2)
            expected_moves += moved
        moves = moves * np.clip(observed / expected_moves, 0.5, 2)
    x = [_summaries(marginals(sum(weights[f] for f in features), first, moves, start)[0], bounds) for _, bounds, _, features, first in weighing]
    y = [labels for labels, *_ in weighing]
    summary = _regression(np.concatenate(x), np.concatenate(y)) if x else np.zeros(4)
    summary[0] -= np.log(surplus)
    return ToxicityModel(weights, moves, start, summary)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity", at_least: float = 0.5) -> DataFrame:
    """``df`` with a struct ``name``: the ``score`` of each whole text and its toxic ``spans``.

    The score is the probability, 0 to 1, that the text is toxic.  Spans are
    words that are toxic with a probability of ``at_least``, as offsets in
    UTF-8 bytes with exclusive ends.  NULL and empty texts are scored as texts
    without words, and have no spans.  Equal texts get equal results.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        known: ToxicityModel = shared.value
        words = Words(texts, ALPHANUMERIC, fold=True)
        found, _ = marginals(sum(known.weights[f] for f in _features(words)), _firsts(words), known.moves, known.start)
        score = 1 / (1 + np.exp(-np.clip(_summaries(found, words.bounds) @ known.summary, -30, 30)))
        toxic = np.flatnonzero(found >= at_least)
        rows = words.rows[toxic]
        offsets = words.row_bytes[rows]
        spans = pa.StructArray.from_arrays([pa.array(words.starts[toxic] - offsets), pa.array(words.ends[toxic] - offsets)], ["start", "end"])
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return [score, pa.ListArray.from_arrays(bounds, spans)]

    return with_result(df, name, FIELDS, text, compute)
