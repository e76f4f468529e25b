"""Removal of long word passages that an earlier document holds too.

Hashing every window of 50 words would shuffle one row per word.  Instead,
shorter windows are hashed only at positions that, modulo a period, lie in a
difference cover: a set in which every distance between two positions occurs.
Two copies of a long passage start at positions that differ by some distance,
so both hash one and the same place of the passage, wherever it lies in either
document.  Only around such shared anchors are the full windows compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.namesakes import tell_namesakes
from adtrail.llm.rows import with_result
from adtrail.llm.texthash import Words, slices

#: Every distance modulo 31 is a difference of two of these.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)

FIELDS = T.StructType([T.StructField("n_words", T.LongType(), False), T.StructField("n_removed", T.LongType(), False),
                       T.StructField("text", T.StringType(), False)])


def _anchors(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Hash and place of the window of ``size`` words at each cover position."""
    covered = np.isin(np.arange(PERIOD), COVER)
    for part in slices(batches):
        words = Words(part.column("text"))
        at, hashes = words.windows(size)
        rows = words.rows[at]
        place = at - words.bounds[rows]
        chosen = covered[place % PERIOD]
        yield pa.RecordBatch.from_arrays([
            pa.array(hashes[chosen].view(np.int64)), pa.array(place[chosen].astype(np.int32)),
            part.column("twin").take(pa.array(rows[chosen])), part.column("id").take(pa.array(rows[chosen])),
        ], ["anchor", "place", "twin", "id"])


def _windows(batches: Iterable[pa.RecordBatch], size: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Hash and start of the windows of ``size`` words that hold one of the row's shared anchors.

    The id comes last, so that what changes from row to row lies together and the shuffle compresses the rest.
    """
    for part in slices(batches):
        words = Words(part.column("text"))
        places = part.column("places")
        rows = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
        marks = np.zeros(len(words) + 1, np.int64)
        marks[words.bounds[rows] + places.flatten().to_numpy()] = 1
        before = np.concatenate([[0], np.cumsum(marks)])
        at, hashes = words.windows(size)
        chosen = before[at + size - anchor + 1] > before[at]
        rows = words.rows[at[chosen]]
        yield pa.RecordBatch.from_arrays([
            pa.array(hashes[chosen].view(np.int64)), pa.array((at[chosen] - words.bounds[rows]).astype(np.int32)),
            part.column("twin").take(pa.array(rows)), part.column("id").take(pa.array(rows)),
        ], ["window", "start", "twin", "id"])


def _without(texts: pa.Array, wholes: pa.Array, starts: pa.Array, size: int) -> list:
    """Words, removed words and what is left of each text, without the windows at ``starts`` or without all of it."""
    found: tuple[list, list, list] = ([], [], [])
    for text, whole, own in zip(texts.to_pylist(), wholes.to_pylist(), starts.to_pylist()):
        words = (text or "").encode().split()
        kept = [] if whole and len(words) >= size else words
        if own and kept:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own, 1)
            np.add.at(change, np.array(own) + size, -1)
            kept = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        for column, value in zip(found, (len(words), len(words) - len(kept), b" ".join(kept).decode())):
            column.append(value)
    return list(found)


def remove_shared_passages(df: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 50) -> DataFrame:
    """One row per row of ``df``: its id, ``n_words``, ``n_removed`` and the ``text`` that is left.

    Words are runs without ASCII white space, compared as they are.  A word is
    removed if it lies in a window of ``words`` words that also occurs in a row
    with a smaller id; windows are looked up in the input, not in what is left.
    What is left is joined by single spaces.  NULL and empty texts have no
    words.  Rows without an id neither lose words nor take them from others,
    and rows that share an id don't take words from one another.

    Texts equal to one with a smaller id are found by their digest and take no
    part in the comparison of windows.  A passage that very many rows share is
    counted before the shuffle, and joins on it can be split.
    """
    if words <= PERIOD:
        raise ValueError(f"passages must have more than {PERIOD} words")
    size = words - PERIOD + 1
    rows = tell_namesakes(df.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "id", "text", "twin")
    known = rows.where("id IS NOT NULL AND text IS NOT NULL")

    digests = known.select("id", "twin", F.unhex(F.md5("text")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = digests.join(firsts, "digest").where("id > first").select("id", "twin").distinct()

    id_type = rows.schema["id"].dataType.simpleString()
    # An anti-join would move below the naming of columns, and the texts would be shuffled once more for it.
    originals = known.join(copies.withColumn("copy", F.lit(True)), ["id", "twin"], "left").where("copy IS NULL").select("id", "twin", "text")
    anchors = originals.mapInArrow(lambda batches: _anchors(batches, size), f"anchor long, place int, twin long, id {id_type}")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    places = anchors.join(shared, "anchor").groupBy("id", "twin").agg(F.collect_list("place").alias("places"))
    windows = known.join(places, ["id", "twin"]).select("id", "twin", "text", "places").mapInArrow(
        lambda batches: _windows(batches, words, size), f"window long, start int, twin long, id {id_type}")
    owners = windows.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    taken = windows.join(owners.select("window", "owner"), "window").where("owner < id")

    removed = (taken.select("id", "twin", "start", F.lit(False).alias("whole")).union(copies.select("id", "twin", F.lit(None).cast("int"), F.lit(True)))
               .groupBy("id", "twin").agg(F.max("whole").alias("whole"), F.collect_list("start").alias("starts")))
    others = rows.where("id IS NULL OR text IS NULL").withColumns(
        {"whole": F.lit(None).cast("boolean"), "starts": F.lit(None).cast("array<int>")})

    def cleaned(marked: DataFrame) -> DataFrame:
        found = with_result(marked, "cleaned", FIELDS, "text", lambda *columns: _without(*columns, words), ("text", "whole", "starts"))
        return found.select(F.col("id").alias(id_column), "cleaned.*")

    # Cleaned apart and then stacked: both joins on the texts then read one and the same shuffle of them.
    return cleaned(known.join(removed, ["id", "twin"], "left")).union(cleaned(others))
