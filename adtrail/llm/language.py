"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of a bounded sample of labelled texts in Spark.
The log-probabilities of all languages form one small matrix, which is
broadcast; whole texts are scored in numpy, many at a time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.rows import with_result
from adtrail.llm.texthash import slices, utf8

#: Lengths of the n-grams and the number of buckets that they are hashed into.
GRAMS, BUCKETS = (2, 3), 1 << 16
UNDETERMINED = "und"

FIELDS = T.StructType([T.StructField("lang", T.StringType(), False), T.StructField("score", T.DoubleType(), False)])


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has a row per language and a column per bucket; ``priors`` are logs too."""

    languages: list[str]
    log_probabilities: np.ndarray
    priors: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """True for the code points that are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a text column, capitals of the Latin-1 range made small, and the offset of each row."""
    data, bounds = utf8(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).copy()
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    capital = ((codes - np.uint32(0x41)) < 26) | (((codes - np.uint32(0xC0)) < 31) & (codes != 0xD7))
    return codes + capital * np.uint32(32), before[bounds]


def _buckets(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each length of n-gram with the bucket of the one that starts at each position."""
    mixed = np.full(len(codes), BUCKETS + 1, np.uint32)
    for size in range(1, min(max(GRAMS), len(codes)) + 1):
        mixed = (mixed[: len(codes) - size + 1] ^ codes[size - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if size in GRAMS:
            yield size, (mixed & np.uint32(BUCKETS - 1)).astype(np.int64)


def train_language_model(df: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id",
                         max_texts: int = 5_000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model to at most about ``max_texts`` labelled texts of each language.

    The texts are those whose hashed ids are smallest, so the sample is the same
    in every run.  Rows without a label or a text are left out.  Counts are
    summed per task and language before the shuffle.
    """
    known = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), (F.xxhash64(F.col(id_column)) / 2.0**64 + 0.5).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1, BUCKETS)), np.zeros(1))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, max_texts / sizes[k])])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in slices(batches):
            codes, bounds = _characters(part.column("text"))
            for row, label in enumerate(part.column("lang").to_pylist()):
                own = counts.setdefault(label, np.zeros(BUCKETS, np.int64))
                for _, found in _buckets(codes[bounds[row] : bounds[row + 1]]):
                    own += np.bincount(found, minlength=BUCKETS)
        for label, own in counts.items():
            full = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(full)), pa.array(full), pa.array(own[full])], ["lang", "bucket", "n"])

    counted = (known.where(F.col("draw") < F.element_at(share, F.col("lang"))).select("lang", "text")
               .mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[counted["bucket"], np.searchsorted(languages, counted["lang"].astype(str))] += counted["n"]
    priors = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).T.copy(), np.log(priors / priors.sum()))


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``df`` with a struct ``name``: the likeliest ``lang`` of the whole text and its probability as ``score``.

    Texts that are NULL or have no letter are ``und`` with a score of 0.  Equal
    texts get equal results; a tie goes to the language first in order.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        known: LanguageModel = shared.value
        codes, bounds = _characters(texts)
        totals = np.tile(known.priors, (len(texts), 1))
        full = np.flatnonzero(bounds[1:] > bounds[:-1])
        for size, found in _buckets(codes):
            crossing = (bounds[1:-1, None] - np.arange(1, size)).ravel()  # n-grams that run into the next row
            crossing = crossing[(crossing >= 0) & (crossing < len(found))]
            for k, log_probability in enumerate(known.log_probabilities):
                each = np.zeros(len(codes))
                each[: len(found)] = log_probability[found]
                each[crossing] = 0
                totals[full, k] += np.add.reduceat(each, bounds[:-1][full])
        best = totals.argmax(axis=1)
        score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        letters = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(_letters()[codes], out=letters[1:])
        blank = letters[bounds[1:]] == letters[bounds[:-1]]
        names = np.where(blank, UNDETERMINED, np.array(known.languages, object)[best])
        return [names, np.where(blank, 0.0, score)]

    return with_result(df, name, FIELDS, text, compute)
