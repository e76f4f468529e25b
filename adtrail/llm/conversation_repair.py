"""Repair of chat logs whose turns are blank, repeated, cut off, lost or under the wrong role.

A well-formed conversation may open with a system turn, and then user and
assistant take turns, the assistant last.  The cheapest edits that give such an
order are found by dynamic programming over the turns of a conversation.  It
only needs to know the cheapest way to each of four places in that order, so the
turns are streamed, sorted, through one task, whatever their number.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and what a cut-off turn adds if it stays.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Turns whose choices are kept as numbers; earlier ones are packed.
BLOCK = 1 << 16

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")

# Places in the order of roles: nothing yet, after the system turn, after a user's, after an assistant's.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_SPOKEN = {_EMPTY: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}


def _edits(place: int, initial: str, delete: bool, cut_off: bool) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn from ``place`` on, turns inserted before it included, with the place after it and their cost."""
    before, cost = "", 0
    for _ in range(3):
        yield before + "D", place, cost + DELETE
        if not delete:
            spoken = _SPOKEN[place]
            kept = _SYSTEM if initial == "s" and place == _EMPTY else spoken if initial and initial == _ROLES[spoken][0] else None
            if kept is not None:
                yield before + "K", kept, cost + CUT_OFF * cut_off
            yield before + "R", spoken, cost + REROLE + CUT_OFF * cut_off
        before, place, cost = before + "I", _SPOKEN[place], cost + INSERT


@cache
def _step(state: tuple, initial: str, delete: bool, cut_off: bool) -> tuple[tuple, int, tuple]:
    """The next state, what every way costs more by then, and the edits that lead to each place.

    A state lists (place, cost above the least, rank of its edits in ASCII
    order).  All edits so far end with that of the latest turn, so none begin
    another and their order never changes later.  There are few states, so a
    step is worked out once and then looked up.
    """
    best: dict[int, tuple] = {}
    for place, cost, rank in state:
        for edits, after, more in _edits(place, initial, delete, cut_off):
            way = (cost + more, rank, edits, place)
            if after not in best or way < best[after]:
                best[after] = way
    least = min(way[0] for way in best.values())
    ranked = sorted(best, key=lambda after: best[after][1:3])
    following = tuple((after, best[after][0] - least, ranked.index(after)) for after in sorted(best))
    return following, least, tuple((after, best[after][3], best[after][2]) for after in sorted(best))


def _closing(place: int) -> str:
    return {_EMPTY: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}[place]


class Repair:
    """The state of one conversation while its turns go by."""

    def __init__(self) -> None:
        self.state, self.cost = ((_EMPTY, 0, 0),), 0
        self.digests = {_EMPTY: hashlib.sha256()}
        self.steps: dict[tuple, int] = {}
        self.recent, self.packed = array("H"), []
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.initial = None
        self.numbers = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in _LEGAL:
            self.counts["illegal"] += 1
        self.initial = initial
        self.state, more, ways = _step(self.state, initial if initial in ("s", "u", "a") else "", fault in ("blank", "duplicate"), fault == "truncated")
        self.cost += more
        self.recent.append(self.steps.setdefault(ways, len(self.steps)))
        if len(self.recent) == BLOCK:
            self.packed.append(zlib.compress(self.recent.tobytes(), 1))
            self.recent = array("H")
        self.digests = {after: self._spoken(before, edits, role, text) for after, before, edits in ways}

    def _spoken(self, place: int, edits: str, role: str = "", text: str = ""):
        """The digest of what has been said by ``place``, and then by ``edits``."""
        digest = self.digests[place]
        for edit in edits:
            if edit == "D":
                continue
            after = _SYSTEM if edit == "K" and role[:1] == "s" else _SPOKEN[place]
            said = "" if edit == "I" else text
            digest = digest.copy()
            digest.update(f"{'' if place == _EMPTY else chr(10)}{role if edit == 'K' else _ROLES[after]}:{said}".encode())
            place = after
        return digest

    def result(self) -> tuple:
        """The columns of ``RESULT``."""
        cost, _, place = min((cost + INSERT * len(_closing(place)), rank, place) for place, cost, rank in self.state)
        digest = self._spoken(place, _closing(place)).hexdigest()
        edits, ways = [_closing(place)], list(self.steps)
        for block in (self.recent, *(array("H", zlib.decompress(p)) for p in reversed(self.packed))):
            for step in reversed(block):
                place, edit = next((before, edit) for after, before, edit in ways[step] if after == place)
                edits.append(edit)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.counts.values(), self.cost + cost, "".join(reversed(edits)), digest


def repair_conversations(df: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits that mend it, and a digest of the result.

    Turns are taken by number, those without one first, ties by role and text.
    ``blank``, ``duplicate`` (role and text occurred before) and ``truncated``
    (no full stop, exclamation or question mark at the end) count each turn by
    its first fault only.  ``gaps`` counts numbers that are missing, ``illegal``
    neighbours whose roles don't follow one another.

    ``audit`` has one letter for each edit: K keeps a turn, R gives it the other
    role, D deletes it, I inserts an empty one.  Blank and repeated turns are
    deleted.  Of equally cheap edits the first in ASCII order are taken.
    ``repaired_sha256`` is of the lines ``role:text`` that are left.

    NULL roles and texts are read as one space, and rows without an id as one
    conversation.  Repeats are marked where equal turns meet, so no task has to
    remember the texts of a long conversation.
    """
    spaced = [F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    turns = df.select(F.col(id_column).alias("id"), F.col(turn).cast("long").alias("turn"), *spaced)
    kind = turns.schema["id"].dataType
    alike = Window.partitionBy("id", F.xxhash64("role", "text"), F.length("text")).orderBy("turn")
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(ending == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    ordered = (turns.withColumn("fault", fault).repartition("id")
               .sortWithinPartitions("id", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate"))
               .select(F.col("id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault"))  # pandas has no long that may be NULL
    columns = ["id", *[c.split()[0] for c in RESULT.split(", ")]]

    def stream(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, going = None, None
        for batch in batches:
            done = []
            values = [batch[c].astype(object).where(batch[c].notna(), None) for c in ("id", "turn", "role", "text", "fault")]
            for key, number, role, text, fault in zip(*values):
                if going is None or key != current:
                    if going is not None:
                        done.append((current, *going.result()))
                    current, going = key, Repair()
                going.add(None if number is None else int(number), role, text, fault)
            if done:
                yield pd.DataFrame(done, columns=columns)
        if going is not None:
            yield pd.DataFrame([(current, *going.result())], columns=columns)

    found = ordered.mapInPandas(stream, f"id string, {RESULT}")
    return found.select(F.col("id").cast(kind).alias(id_column), *columns[1:])
