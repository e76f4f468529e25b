"""Quality rules on repetition within a text, from suffix arrays over its words.

The suffixes of a text, sorted, put equal beginnings side by side; the longest
common prefix of neighbours then gives every maximal repeated run of words.
The union of those runs is the repeated share of the text, and the longest of
them its longest repeat.  Both are bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.rows import with_result
from adtrail.llm.texthash import NOT_SPACE, Words, mix, row_sums

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

FIELDS = T.StructType([T.StructField(name, T.LongType(), False) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")])


@dataclass(frozen=True)
class RepetitionRules:
    """Bounds of a text worth keeping.

    ``repeat_words``: repeats of fewer words don't count.  ``min_words``: fewer
    words fail.  ``max_repeated``: percentage of words inside repeats.
    ``max_longest``: percentage of the words that the longest repeat may take.
    """

    repeat_words: int = 8
    min_words: int = 20
    max_repeated: int = 30
    max_longest: int = 20


def longest_repeats(letters: np.ndarray, at_least: int) -> np.ndarray:
    """For each position, the length of the longest run starting there that also starts elsewhere.

    A suffix array by prefix doubling: suffixes are sorted by their first 1, 2,
    4... letters, and only those still tied are sorted again.  Lengths under
    ``at_least`` are given as 0.
    """
    n = len(letters)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    suffixes = np.argsort(letters)
    open_at, key, size = np.arange(n), letters[suffixes], 1
    rank, levels = np.empty(n, np.int64), []
    while True:
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        firsts = np.flatnonzero(new[:-1])
        rank[suffixes[open_at]] = np.repeat(open_at[firsts], np.diff(np.append(firsts, len(key))))
        levels.append(rank.astype(np.int32 if n < 2**31 else np.int64))
        open_at = open_at[~(new[:-1] & new[1:])]
        if not len(open_at):
            break
        tied = suffixes[open_at]
        after = np.where(tied + size < n, rank[np.minimum(tied + size, n - 1)], -1)
        key = rank[tied] * (n + 1) + after + 1
        order = np.argsort(key)
        suffixes[open_at], key, size = tied[order], key[order], size * 2
    coarse = at_least.bit_length() - 1
    if coarse >= len(levels):
        return longest
    tied = levels[coarse][suffixes]
    pairs = np.flatnonzero(tied[1:] == tied[:-1])
    left, right = suffixes[pairs], suffixes[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = inside & (levels[power][np.where(inside, a, 0)] == levels[power][np.where(inside, b, 0)])
        common += same.astype(np.int64) << power
    longest[right] = common
    longest[left] = np.maximum(longest[left], common)
    longest[longest < at_least] = 0
    return longest


def measure(texts: pa.Array, repeat_words: int) -> list[np.ndarray]:
    """The counts named in ``FIELDS`` for each text."""
    words = Words(texts)
    rows, at = words.rows, np.arange(len(words))
    # Letters differ between rows, so no repeat crosses from one text to another.
    letters = mix(words.hashes + rows.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    longest = longest_repeats(letters, repeat_words)
    covered = np.maximum.accumulate(at + longest) > at
    most = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(most, rows[longest > 0], longest[longest > 0])

    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.union1d(words.row_bytes, breaks + 1)
    starts = starts[starts < len(words.data)]
    row_ends = words.row_bytes[np.searchsorted(words.row_bytes, starts, side="right")]
    line_ends = np.minimum(np.append(breaks, len(words.data))[np.searchsorted(breaks, starts)], row_ends)
    full = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, starts)
    line_rows = np.searchsorted(words.row_bytes, starts[full], side="right") - 1
    lines = mix(words.byte_hashes(starts[full], line_ends[full]) + line_rows.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False

    characters = NOT_SPACE[words.data] & ((words.data & 0xC0) != 0x80)
    return [
        words.counts.astype(np.int64),
        row_sums(characters, words.row_bytes),
        row_sums(_SYMBOLS[words.data], words.row_bytes),
        np.bincount(line_rows[again], minlength=len(most)).astype(np.int64),
        row_sums(covered, words.bounds),
        most,
    ]


def repetition_rules(df: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text",
                     name: str = "repetition") -> DataFrame:
    """``df`` with a struct ``name``: the counts of ``FIELDS``, ``base_failed`` and ``kept``.

    Words are runs without ASCII white space.  ``word_chars`` are the characters
    in them, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside repeats
    and ``longest_repeat`` the words of the longest one.  ``base_failed`` says
    that the text has too few words or too many inside repeats; ``kept`` that it
    hasn't, and that no single repeat takes too much of it.  NULL and empty
    texts have no words and fail.  Rows are judged alone: repeated rows get equal results.
    """
    measured = with_result(df, name, FIELDS, text, lambda texts: measure(texts, rules.repeat_words))
    n, found = F.col(f"`{name}`.n_words"), F.col(f"`{name}`")
    failed = (n < rules.min_words) | (100 * found["n_repeat_words"] > rules.max_repeated * n)
    dominated = 100 * found["longest_repeat"] > rules.max_longest * n
    return measured.withColumn(name, found.withField("base_failed", failed).withField("kept", ~failed & ~dominated))
