"""Chat logs to training texts: snapshots of growing conversations collapse into the longest.

A chat service that logs the whole history with every reply leaves each
conversation many times, each time one turn longer.  A hash of all turns up to
each turn identifies such snapshots: a conversation is superseded if its last
hash occurs within a longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that are hashed, sorted and rendered together; longer conversations are put together from such blocks.
BLOCK_TURNS = 1024


def _turn_hash() -> Column:
    """A hash of one turn, its number included, that tells NULL from empty."""
    return F.xxhash64("turn", F.col("role").isNull(), F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit("")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """(``id``, ``turn``, ``prefix``): a hash of all turns of the conversation up to each turn.

    Hashes of turns are combined by exclusive or, first within blocks of turn
    numbers, then over the blocks before, so a very long conversation is spread
    over many tasks.
    """
    hashed = turns.select("id", "block", "turn", _turn_hash().alias("hash")).distinct()
    blocks = hashed.groupBy("id", "block").agg(F.bit_xor("hash").alias("whole"))
    before = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("id", "block", F.coalesce(F.bit_xor("whole").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("id", "block").orderBy("turn")
    return (hashed.join(blocks, ["id", "block"])
            .select("id", "turn", F.bit_xor("hash").over(within).bitwiseXOR(F.col("before")).alias("prefix")).distinct())


def collapse_conversations(df: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The longest snapshot of each conversation, rendered: its id, ``n_turns`` and ``text``.

    A conversation is left out if its turns are the first turns of another one,
    or all turns of one with a smaller id; numbers, roles and texts must agree.
    Each turn is rendered as ``<|role|>``, its text and ``<|end|>`` on lines of
    their own, in order of number, role and text.

    Repeated turns count once.  NULL numbers come first, NULL roles are rendered
    as ``unknown`` and NULL texts as empty ones.  Rows without an id belong to
    no conversation and are left out.
    """
    number = F.coalesce(F.col(turn).cast("long"), F.lit(-1))
    turns = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), number.alias("turn"), F.floor(F.greatest(number, F.lit(0)) / BLOCK_TURNS).alias("block"),
        F.col(role).alias("role"), F.col(text).alias("text"))
    prefixes = _prefixes(turns)
    ends = prefixes.groupBy("id").agg(F.max("turn").alias("turn"), F.max_by("prefix", "turn").alias("prefix"))
    passed = prefixes.join(ends.select("id", F.col("turn").alias("last")), "id").where("turn < last").select("turn", "prefix").distinct()
    longest = ends.join(passed, ["turn", "prefix"], "left_anti").groupBy("turn", "prefix").agg(F.min("id").alias("id"))
    line = F.struct("turn", "role", "text")
    rendered = F.transform(F.array_sort(F.collect_set(line)), lambda t: F.concat(
        F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")), F.lit("\n<|end|>\n")))
    blocks = (turns.join(longest.select("id"), "id", "left_semi").groupBy("id", "block").agg(rendered.alias("lines"))
              .select("id", F.struct("block", F.size("lines").alias("n"), F.array_join("lines", "").alias("text")).alias("part")))
    parts = F.array_sort(F.collect_list("part"))
    return (blocks.groupBy(F.col("id").alias(id_column)).agg(F.sum("part.n").alias("n_turns"), parts.alias("parts"))
            .select(id_column, "n_turns", F.array_join("parts.text", "").alias("text")))
