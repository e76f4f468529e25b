"""How corpus filters act together: what each removes in every order of applying them.

Every row either passes or fails each of ``k`` filters, so the rows of one part
of a corpus are summed up in a table of 2 x 2 x ... x 2 counts.  What a filter
removes after some others is a sum over that table: along the axis of each
filter it takes the rows that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def contract(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` for each row of ``chosen``, which weighs pass and fail along every axis.

    ``counts`` has one axis for what is counted and one of length 2 for each
    filter; ``chosen`` has the shape (sums, filters, 2).
    """
    axes = ascii_lowercase[: chosen.shape[1]]
    each = ",".join(f"Z{a}" for a in axes)
    return np.einsum(f"Y{axes},{each}->ZY", counts, *np.moveaxis(chosen, 1, 0), optimize=True)


def audit_counts(counts: np.ndarray, filters: str) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Each order of ``filters`` with each of its steps, and the numbers that belong to them.

    The numbers are rows kept after the step, removed in it, failing its filter
    but removed earlier, failing its filter only, the filter's removals summed
    over all orders, and then the removed rows that have each further mark.
    """
    orders = list(permutations(range(len(filters))))
    steps = [(order, k) for order in orders for k in range(len(filters))]

    def choice(here: tuple, earlier: tuple, later: tuple) -> np.ndarray:
        chosen = np.empty((len(steps), len(filters), 2), np.int64)
        for row, (order, k) in enumerate(steps):
            chosen[row, order[:k]], chosen[row, order[k]], chosen[row, order[k + 1 :]] = earlier, here, later
        return contract(counts, chosen)

    removed = choice(_FAIL, _PASS, _ALL)
    own = np.array([order[k] for order, k in steps])
    shapley = np.bincount(own, removed[:, 0], minlength=len(filters)).astype(np.int64)[own]
    found = [choice(_PASS, _PASS, _ALL)[:, 0], removed[:, 0], choice(_FAIL, _ALL, _ALL)[:, 0] - removed[:, 0],
             choice(_FAIL, _PASS, _PASS)[:, 0], shapley, *removed[:, 1:].T]
    return [("".join(filters[f] for f in order), k + 1) for order, k in steps], np.stack(found, axis=1)


def audit_filters(df: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of the filters and step: what the step's filter does there.

    ``df`` has one boolean column per filter, true where a row fails it; each is
    named by one letter.  ``part`` names a text column, and ``marks`` boolean
    columns whose losses are of interest.  The result has ``part``,
    ``filter_order``, ``step`` (from 1), ``kept``, ``removed``, ``redundant``,
    ``unique_fails``, ``shapley`` and one ``<mark>_lost`` for each mark.

    NULL in a filter counts as passed, in a mark as not set, and as part like
    an empty text.  Repeated rows count as often as they occur.  Only the counts of
    ``2 ** len(filters)`` cells for each part are shuffled.
    """
    names, filters = list(marks), "".join(filters)
    cell = F.lit(0)
    for letter in filters:
        cell = cell * 2 + F.coalesce(F.col(letter), F.lit(False)).cast("int")
    cells = df.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), cell.alias("cell")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(m), 1)).alias(f"{m}_lost") for m in names])
    numbers = ["kept", "removed", "redundant", "unique_fails", "shapley", *[f"{m}_lost" for m in names]]

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 + len(names), 2 ** len(filters)), np.int64)
        counts[:, rows["cell"]] = rows[["rows", *numbers[5:]]].to_numpy().T
        steps, found = audit_counts(counts.reshape(-1, *[2] * len(filters)), filters)
        out = pd.DataFrame(found, columns=numbers)
        out.insert(0, "part", key[0])
        out.insert(1, "filter_order", [order for order, _ in steps])
        out.insert(2, "step", [k for _, k in steps])
        return out

    schema = "part string, filter_order string, step int, " + ", ".join(f"`{n}` long" for n in numbers)
    return cells.groupBy("part").applyInPandas(audit, schema)


def document_failures(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, boolean ``A`` to ``D``, ``first``, ``second``) for each row: which filters a text fails, and two hashes of it.

    A: under 200 words.  B: under half of the words are distinct.  C: over a
    fiftieth of the characters are capitals.  D: a symbol that prose lacks.
    NULL is an empty text.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in (id_column, text)]
    whole = F.coalesce(F.col(text), F.lit(""))
    read = df.select(*others, F.col(id_column).alias("id"), whole.alias("whole"), F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "").alias("words"))
    capitals = F.length(F.regexp_replace("whole", "[^A-Z]+", ""))
    return read.select(
        *others, "id", (F.size("words") < 200).alias("A"), (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * capitals > 2 * F.length("whole")).alias("C"), F.col("whole").rlike("[#$%&*|]").alias("D"),
        F.xxhash64("whole").alias("first"), F.xxhash64(F.lit("second"), "whole").alias("second"))


def mark_copies(df: DataFrame, name: str = "E") -> DataFrame:
    """Rows of :func:`document_failures` with a boolean ``name``: a row with a smaller id has the same text.

    Rows without an id come after all others.  Rows are matched by text and id
    together, so a text that a third of all rows share is spread over all tasks.
    """
    least = df.groupBy("first", "second").agg(F.min("id").alias("least"), F.lit(False).alias(name))
    rows, least = df.alias("rows"), least.alias("least")
    same = ((F.col("rows.first") == F.col("least.first")) & (F.col("rows.second") == F.col("least.second"))
            & F.col("rows.id").eqNullSafe(F.col("least.least")))
    return rows.join(least, same, "left").select("rows.*", F.coalesce(F.col(f"least.{name}"), F.lit(True)).alias(name))
