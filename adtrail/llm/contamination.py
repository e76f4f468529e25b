"""Benchmark passages in training texts, found by winnowing.

The fingerprints of a text are the smallest hash of 6 words in every run of 8
such hashes.  Two texts that share 13 words in a row share such a run, and so a
fingerprint, while only about two hashes in nine are kept.  Texts that share a
fingerprint with the benchmark are then compared window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words hashed together (2 + 2 + 2), so that a window of ``n`` words holds ``n - GRAM + 1`` hashes.
GRAM = 6
#: Benchmarks with at most this many fingerprints or windows are sent to every task; larger ones are shuffled.
BROADCAST_ROWS = 200_000

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``text`` replaced by ``n_words``."""
    others = [c for c in df.columns if c != text]
    parts = df.select(*others, F.split(F.coalesce(F.col(text), F.lit("")), _NOT_WORD).alias("parts"))
    empty = (F.col("parts")[0] == "").cast("long") + ((F.size("parts") > 1) & (F.element_at("parts", -1) == "")).cast("long")
    return parts.select(*others, (F.size("parts") - empty).alias("n_words"))


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _NOT_WORD), "")


def _runs(items: str, size: int, make) -> Column:
    """``make`` of every run of ``size`` elements of the array column ``items``."""
    last = F.size(items) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: make(F.slice(items, i, size)))
                  ).otherwise(F.array().cast("array<bigint>"))


def _pair(x: Column, y: Column) -> Column:
    return F.xxhash64(x, y)


def _folded(items: str, other: str, by: int, make) -> Column:
    """``make`` of each element of ``items`` and the one ``by`` places further in ``other``; NULL past its end."""
    return F.zip_with(items, F.slice(other, by + 1, F.greatest(F.size(other), F.lit(1))), make)


def _fingerprints(df: DataFrame, window: int, shorter: list[int]) -> DataFrame:
    """(``key``, ``fingerprint``) of texts, with all runs of the ``shorter`` lengths beside the winnowed hashes.

    Runs are built by doubling, in a few passes over each array.  The last
    hashes of a text cover fewer words; they only add candidates.
    """
    # A lower-cased word depends on that word only; this is as coarse as folding A-Z or coarser.
    one = df.select("key", F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("g1"))
    two = one.select("*", _folded("g1", "g1", 1, _pair).alias("g2"))
    four = two.select("*", _folded("g2", "g2", 2, _pair).alias("g4"))
    least = four.select("key", "g1", _folded("g4", "g2", 4, _pair).alias("least"))
    reach, full = 1, window - GRAM + 1
    while reach < full:
        step = min(reach, full - reach)
        least = least.select("key", "g1", _folded("least", "least", step, lambda x, y: F.least(x, y)).alias("least"))
        reach += step
    kept = [F.col("least")] + [_runs("g1", n, lambda run: F.xxhash64(F.lit(-1), run)) for n in shorter]
    return least.select("key", F.explode(F.array_distinct(F.concat(*kept))).alias("fingerprint"))


def _windows(df: DataFrame, lengths: list[int]) -> DataFrame:
    """(``key``, ``start``, ``length``, ``window``) for the runs of each length of the folded words."""
    folded = df.select("key", F.transform("words", lambda w: F.translate(w, _CAPITALS, _SMALL)).alias("words"))
    each = [folded.select("key", F.posexplode(_runs("words", n, lambda run: F.xxhash64(run))).alias("start", "window"), F.lit(n).alias("length"))
            for n in lengths]
    out = each[0]
    for more in each[1:]:
        out = out.union(more)
    return out


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked to be sent to every task if it is counted to be small enough."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def find_contamination(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                       item_column: str = "item_id", item_text: str = "text", window: int = 13, percent: int = 5) -> DataFrame:
    """One row per row of ``df``: its id, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z read as a-z.  A benchmark item is looked for by every run of ``window``
    of its words, or by all of its words if it has fewer.  ``n_hit`` counts the
    words of the text inside any such run, ``items`` lists the ids of the items
    whose runs occur, as sorted strings, and ``contaminated`` says that at least
    ``percent`` of the words, and one at least, are hit.

    NULL and blank texts have no words and no hits; NULL and blank items are
    never found, and items without an id count as hits but aren't listed.
    Repeated rows get equal results; rows that share an id are judged apart.
    """
    # Structs compare equal where both have NULL, so rows without an id meet too.
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text)).alias("content"))
    texts = df.select(key.alias("key"), F.col(text).alias("text"))
    worded = texts.select("key", words_of(F.col("text")).alias("words"))
    items = benchmark.select(F.col(item_column).cast("string").alias("key"), words_of(F.col(item_text)).alias("words")).where(F.size("words") > 0)
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window)).alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        lengths = [window]
    shorter = [n for n in lengths if n < window]

    wanted = _small(_fingerprints(items, window, shorter).select("fingerprint").distinct())
    likely = _fingerprints(worded, window, shorter).join(wanted, "fingerprint").select("key").distinct()
    item_windows = _windows(items.where(F.size("words") >= window), [window])
    for n in shorter:
        item_windows = item_windows.union(_windows(items.where(F.size("words") == n), [n]))
    item_windows = item_windows.groupBy("window", "length").agg(F.array_sort(F.collect_set("key")).alias("held"))

    suspects = texts.join(likely, "key", "left_semi").select("key", words_of(F.col("text")).alias("words"))
    hits = _windows(suspects, lengths).join(_small(item_windows), ["window", "length"])
    # Spans in order, each adding what lies beyond all before it.
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n")), lambda done, span: F.struct(
        F.greatest(done["reach"], span["end"]).alias("reach"),
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["reach"], span["start"]))).alias("n")), lambda done: done["n"])
    found = hits.groupBy("key").agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("held")))).alias("items"))

    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (count_words(texts, "text").join(found, "key", "left")
            .select(F.col("key.id").alias(id_column), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated")))
