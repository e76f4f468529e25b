"""Near-duplicate texts by SuperMinHash signatures, banding and exact verification.

A signature slot holds the smallest of the ranks that a text's shingles give
it.  Each shingle ranks all slots by a permutation of its own, so the slots of
one text are correlated in a way that lowers the variance of the estimate, and
a text is done as soon as no later rank can improve any slot: after two or
three ranks for a text of some hundred words.

Texts whose signatures agree in a whole band are candidates.  They are linked
only if their full shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.operators.components import checkpointed, connected_components
from adtrail.llm.rows import with_result
from adtrail.llm.texthash import Words, mix, slices

#: Signature slots, a prime number, so that each shingle can rank them by steps of its own.
SLOTS = 509
#: The highest bits of a slot, which hold its rank.
RANK_BITS = 10
#: 31 bands of 4 slots miss a pair of similarity 0.75 once in 100,000 times.
BANDS, BAND_SLOTS = 31, 4
#: Longs that hold two bits of each slot, to estimate similarities without the sets.
BIT_WORDS = 16
#: Longs of the parity sketch, which has one bit for each of as many parts of all shingles.
PARITY_WORDS = 32
#: Classes that meet in a cell of a bucket, others that a class is held against in one round, and rounds at most.
CELL, PARTNERS, ROUNDS = 8, 4, 6
#: Pairs of different components for each class that are compared without a further round.
ENOUGH = 16
#: No further round is made if only one in so many classes meets a likely partner.
RARE = 200

_SKETCH = T.StructType([
    T.StructField("n_shingles", T.LongType(), False),
    T.StructField("set_key", T.BinaryType(), False),
    T.StructField("bands", T.ArrayType(T.LongType(), False), False),
    T.StructField("bits", T.ArrayType(T.LongType(), False), False),
    T.StructField("parity", T.ArrayType(T.LongType(), False), False),
])


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words, sorted; of all words if there are fewer."""
    words = Words(texts, fold=True)
    at, hashes = words.windows(size)
    bounds = np.searchsorted(at, words.bounds)
    sets = [np.unique(hashes[low:high]) for low, high in zip(bounds[:-1], bounds[1:])]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        whole = words.hashes[words.bounds[row] : words.bounds[row + 1]]
        sets[row] = mix((whole * np.arange(3, 3 + 2 * len(whole), 2, dtype=np.uint64)).sum(keepdims=True))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A SuperMinHash signature of ``SLOTS`` slots for each set."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    best = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    spread = mix(elements + np.uint64(1))
    step = (1 + (spread >> np.uint64(33)) % np.uint64(SLOTS - 1)).astype(np.int64)
    slot = ((spread & np.uint64(0x7FFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)
    for rank in range(SLOTS):
        if not len(rows):
            break
        drawn = mix(elements ^ mix(np.full(1, rank + 1, np.uint64))) >> np.uint64(RANK_BITS)
        np.minimum.at(best.reshape(-1), rows * SLOTS + slot, drawn | np.uint64(rank << 64 - RANK_BITS))
        going = (best.max(axis=1) >= np.uint64((rank + 1) << 64 - RANK_BITS))[rows]
        rows, elements, step, slot = rows[going], elements[going], step[going], slot[going]
        slot = (slot + step) % SLOTS
    return best


def _sketch(texts: pa.Array, size: int) -> list:
    sets = shingle_sets(texts, size)
    drawn = signatures(sets)
    keys = [np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() if len(s) else b"" for s in sets]
    banded = drawn[:, : BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(BAND_SLOTS):
        bands = mix(bands + banded[:, :, k] + np.arange(BANDS, dtype=np.uint64))
    pairs = np.zeros((len(sets), BIT_WORDS * 32), np.uint64)
    pairs[:, :SLOTS] = mix(drawn) & np.uint64(3)
    bits = (pairs.reshape(-1, BIT_WORDS, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)
    drawn, bounds = np.concatenate([*sets, np.zeros(0, np.uint64)]), [len(s) for s in sets]
    parity, part = np.zeros((len(sets), PARITY_WORDS), np.uint64), drawn % np.uint64(64 * PARITY_WORDS)
    place = np.repeat(np.arange(len(sets)) * PARITY_WORDS, bounds) + (part >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(parity.reshape(-1), place, np.uint64(1) << (part & np.uint64(63)))
    lists = [pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * x.shape[1], x.view(np.int64).reshape(-1)) for x in (bands, bits, parity)]
    return [np.array([len(s) for s in sets], np.int64), pa.array(keys, pa.binary()), *lists]


def _unlike(a: str, b: str) -> F.Column:
    """The number of slots in which the bits ``a`` and ``b`` differ."""
    total = F.lit(0)
    for k in range(BIT_WORDS):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        total = total + F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return total


def _most_unlike(percent: int) -> int:
    """Slots that may differ at a similarity of ``percent``, with room for 4.5 standard deviations: more pairs are missed by the bands."""
    share = percent / 100
    agree = share + (1 - share) / 4
    return int(SLOTS * (1 - agree) + 4.5 * (SLOTS * agree * (1 - agree)) ** 0.5) + 1


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for half in slices(batches, "text_a") for p in slices([half], "text_b")):
            similar = []
            for x, y in zip(shingle_sets(part.column("text_a"), size), shingle_sets(part.column("text_b"), size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    sides = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(judge, "a long, b long")


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose signature bits and set sizes allow a similarity of ``percent``."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("n", "bits", "parity")]), side)
    return pairs.where(_alike(percent)).select("a", "b")


def _alike(percent: int) -> F.Column:
    """Whether the sketches of ``a`` and ``b`` allow a similarity of ``percent``.

    The smaller of two sets has at least that share of the larger one.  Each
    part of the shingles in which the sets differ in parity holds at least one
    that only one of them has, and there can't be too many of these.  Both tests
    are certain; that of the signatures' bits is all but certain.
    """
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    odd = F.lit(0)
    for k in range(PARITY_WORDS):
        odd = odd + F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k]))
    return sizes & ((100 + percent) * odd <= (100 - percent) * (F.col("n_a") + F.col("n_b"))) & (_unlike("bits_a", "bits_b") <= _most_unlike(percent))


def _placed(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Each class in each of its buckets, with the component that ``links`` put it in."""
    found = connected_components(links)
    return checkpointed(shared.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))


def _open_buckets(placed: DataFrame) -> DataFrame:
    """Buckets in which several components meet, with their ``rows`` and the ``pairs`` of classes of different components."""
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    return (parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("rows"), F.sum(F.col("n").cast("double") ** 2).alias("squares"))
            .where("parts > 1").select("bucket", "rows", ((F.col("rows").cast("double") ** 2 - F.col("squares")) / 2).alias("pairs")))


def _partners(rows: DataFrame, number: int) -> DataFrame:
    """A few pairs (``a``, ``b``) for each class in open buckets, of different components.

    Each bucket is dealt into small cells, in another way for each ``number``,
    and a class meets one other in its cell.
    """
    draw = F.xxhash64("id", F.lit(number))
    dealt = rows.withColumn("cell", F.pmod(draw, F.ceil(F.col("rows") / CELL)))
    chosen = dealt.groupBy("bucket", "cell").agg(F.min_by(F.struct(F.col("id").alias("other"), F.col("component").alias("apart")), draw).alias("chosen"))
    met = dealt.join(chosen, ["bucket", "cell"]).where("component != chosen.apart").select("id", "chosen.other")
    few = F.slice(F.array_sort(F.collect_set(F.struct(F.xxhash64("id", "other").alias("draw"), "other"))), 1, PARTNERS)
    pairs = met.groupBy("id").agg(few.alias("few")).select("id", F.explode("few.other").alias("other"))
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _apart(rows: DataFrame, percent: int) -> DataFrame:
    """Likely pairs (``a``, ``b``) of different components that meet in a bucket, each in the first band that it shares."""
    left = rows.select(*[F.col(c).alias(f"{c}_a") for c in rows.columns])
    right = rows.select(*[F.col(c).alias(f"{c}_b") for c in rows.columns])
    earlier = F.zip_with(F.slice("bands_a", 1, F.col("band_a")), F.slice("bands_b", 1, F.col("band_a")), lambda x, y: x == y)
    met = (F.col("bucket_a") == F.col("bucket_b")) & (F.col("component_a") < F.col("component_b")) & _alike(percent)
    return left.join(right, met & ~F.exists(earlier, lambda same: same)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 75) -> DataFrame:
    """One row per row of ``df``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs without ASCII white space, with A-Z read as a-z; a text's set
    is its distinct runs of ``shingle_words`` words.  Texts are linked if their
    sets have at least ``percent`` of their union in common.  ``component_id``
    is the smallest id that links lead to, and ``kept`` says that it is the
    row's own.  NULL, empty and blank texts have no set and no links, and are
    kept, as are rows without an id, whose component is NULL.  Repeated rows get
    equal results.

    Equal sets are first merged into one class, so exact copies cost nothing
    further.  In each bucket of a band all classes are held against the one of
    smallest id.  While many pairs of different components remain, each class
    then meets a few others at a time, which soon joins a large group of near
    copies without comparing all of them.  At last all classes of a bucket that
    are still in different components are compared by their sketches inside
    the join, and only likely pairs leave it; no bucket is capped.
    """
    named = df.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = checkpointed(with_result(named, "sketch", _SKETCH, "text", lambda t: _sketch(t, shingle_words))
                            .select("id", "sketch.*"))
    usable = sketches.where("id IS NOT NULL AND n_shingles > 0")
    classes = usable.groupBy("set_key").agg(F.min("id").alias("class"))
    heads = usable.join(classes, (usable["id"] == classes["class"]) & (usable["set_key"] == classes["set_key"]), "left_semi")
    heads = heads.dropDuplicates(["id", "set_key"])

    entries = heads.select("id", F.posexplode("bands").alias("band", "bucket"))
    leaders = entries.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    shared = checkpointed(entries.join(leaders.drop("size"), "bucket"))
    members = shared.select("id").distinct()
    texts = checkpointed(named.join(members, "id", "left_semi"))
    bits = checkpointed(heads.select("id", "bits", "parity", "bands", F.col("n_shingles").alias("n")).join(members, "id", "left_semi"))

    first = shared.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = checkpointed(_verified(_likely(first, bits, percent), texts, shingle_words, percent))
    for number in range(1, ROUNDS + 1):
        placed = _placed(shared, links)
        split = checkpointed(_open_buckets(placed))
        rows, pairs = split.agg(F.sum("rows"), F.sum("pairs")).first()
        if not rows or pairs <= ENOUGH * rows:
            break
        met = checkpointed(_likely(_partners(placed.join(split, "bucket"), number), bits, percent))
        if RARE * met.count() < rows:  # few pairs will leave the join below, so it needs no further round
            break
        more = checkpointed(_verified(met, texts, shingle_words, percent))
        if more.isEmpty():
            break
        links = links.union(more)
    else:
        placed = _placed(shared, links)
        split = _open_buckets(placed)

    open_rows = placed.join(split.select("bucket"), "bucket", "left_semi").select("bucket", "band", "id", "component").join(bits, "id")
    more = _verified(_apart(open_rows, percent), texts, shingle_words, percent)

    found = placed.where("id != component").select("id", "component").distinct()
    joined = connected_components(found.union(more)).withColumnRenamed("id", "class")
    answers = classes.join(joined, "class", "left").select("set_key", F.coalesce("component", "class").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketches.select("id", "n_shingles", "set_key").join(answers, "set_key", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    (F.col("id").isNull() | (F.col("id") == component)).alias("kept")))
