"""Secrets in texts: regex rules behind an inverted index of trigrams.

Most rules can only match where certain three-character strings occur, such as
``tok``, ``oke`` and ``ken``.  Those are read off each rule's expression as a
Boolean query.  Postings of the queried trigrams are gathered over all texts
and intersected, and only the texts that remain are searched with the
expression itself.  Rules without such strings search every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: all matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    Matches are taken from the left and don't overlap; one that is too short
    still uses up its characters.  The pattern is a Java expression.  For rules
    without fixed strings, ``probe`` is one that long enough matches contain and
    that is quickly looked for.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    probe: str | None = None


#: Assignments of passwords and tokens, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
)
#: Published forms of keys and tokens that services issue.
ISSUED_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    SecretRule("maps", r"AIza[A-Za-z0-9_-]+", 0, 39),
    SecretRule("payment", r"sk_live_[A-Za-z0-9]+", 0, 32),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + ISSUED_RULES

_UNKNOWN, _MOST = "\0", 64
#: Trigrams of one alternative that are asked for; the expression itself checks the rest.
_BITS = 63


def _strings(parsed) -> list[str]:
    """What a parsed expression can match, one string per alternative, with ``_UNKNOWN`` for whatever isn't fixed."""
    found = [""]
    for kind, value in parsed:
        if kind is op.LITERAL:
            each = [chr(value)]
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            each = [chr(v) for _, v in value]
        elif kind is op.BRANCH:
            each = [s for branch in value[1] for s in _strings(branch)]
        elif kind is op.SUBPATTERN:
            each = _strings(value[3])
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            each = ["", *_strings(value[2])]
        elif kind is op.MAX_REPEAT and value[0]:
            each = [s + _UNKNOWN for s in _strings(value[2])]
        elif kind is op.AT:
            continue
        else:
            each = [_UNKNOWN]
        each = each if len(found) * len(each) <= _MOST else [_UNKNOWN]
        found = [a + b for a in found for b in each]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, all of one of which occur wherever ``pattern`` matches; none if nothing is sure."""
    sets = set()
    for text in _strings(_parser.parse(pattern)):
        runs = text.lower().split(_UNKNOWN)
        sets.add(frozenset(run[k : k + 3] for run in runs for k in range(len(run) - 2)))
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _anywhere(trigrams: Sequence[str]) -> str:
    """An expression whose group 1 is whichever of ``trigrams`` starts at a place.

    Most places are ruled out by a look at their three characters; the others
    are compared with the trigrams of their first character only.
    """
    likely = "".join("[" + "".join(map(re.escape, sorted(set(each)))) + "]" for each in zip(*trigrams))
    ends: dict[str, list[str]] = {}
    for trigram in trigrams:
        ends.setdefault(trigram[0], []).append(re.escape(trigram[1:]))
    return f"(?={likely})(?=(" + "|".join(f"{re.escape(first)}(?:{'|'.join(each)})" for first, each in ends.items()) + "))"


def _postings(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """(``trigram``, ``key``) for each of ``trigrams`` that a text holds in any case, found in one pass over the text."""
    held = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_anywhere(trigrams)), F.lit(1)))
    return texts.select(F.explode(held).alias("trigram"), "key")


def _candidates(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """(``key``, ``kinds``): the rules whose trigram query a text fulfils.

    Each alternative of a rule intersects the postings of its trigrams: every
    posting sets the trigram's bit, and texts with all bits set remain.  Bits
    are combined before the shuffle, and a repeated text changes nothing.
    """
    queries = [(rule.kind, sorted(trigrams)[:_BITS]) for rule in rules for trigrams in trigram_query(rule.pattern)]
    uses: dict[str, list[Column]] = {}
    for number, (_, trigrams) in enumerate(queries):
        for place, trigram in enumerate(trigrams):
            uses.setdefault(trigram, []).append(F.struct(F.lit(number).alias("query"), F.lit(1 << place).cast("long").alias("bit")))
    used = F.create_map(*[x for trigram, each in uses.items() for x in (F.lit(trigram), F.array(*each))])
    lists = _postings(texts, list(uses)).select("key", F.inline(used[F.col("trigram")]))
    full = F.array(*[F.lit((1 << len(trigrams)) - 1).cast("long") for _, trigrams in queries])
    met = lists.groupBy("key", "query").agg(F.bit_or("bit").alias("bits")).where(F.col("bits") == F.get(full, F.col("query")))
    kinds = F.array(*[F.lit(kind) for kind, _ in queries])
    return met.groupBy("key").agg(F.collect_set(F.get(kinds, F.col("query"))).alias("kinds"))


def _spans(rule: SecretRule, order: int) -> Column:
    """Start, end and rule of each match in the column ``text``, in code points."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("whole"),
                           F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"))
    none = F.array().cast("array<struct<start:int,end:int,rule:int>>")

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["before"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(order).alias("rule"))
        return F.struct(end.alias("at"), F.when(F.length(match["part"]) >= rule.min_length, F.concat(done["found"], F.array(span)))
                        .otherwise(done["found"]).alias("found"))

    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])


def find_secrets(df: DataFrame, text: str = "text", name: str = "secrets", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``df`` with a column ``name``: an array of (``start``, ``end``, ``rule``) in order, empty where nothing is found.

    Offsets count code points from 0, ends are exclusive, and ``rule`` is the
    place of the rule in ``rules``; spans of different rules may overlap.  NULL
    and empty texts have no spans, and repeated rows get equal ones.  All other
    columns are kept; one already called ``name`` is replaced.
    """
    df = df.drop(name)
    key = F.struct(F.xxhash64(F.col(text)).alias("content"), F.length(text).alias("length"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    kept = [F.col(f"`{c}`") for c in df.columns]
    joined = df.select(F.struct(*kept).alias("row"), key.alias("key"), F.col(text).alias("text"))
    if indexed:
        found = _candidates(df.where(F.col(text).isNotNull()).select(key.alias("key"), F.col(text).alias("text")), indexed)
        joined = joined.join(found, "key", "left")
    none = F.array().cast("array<struct<start:int,end:int,rule:int>>")
    spans = []
    for order, rule in enumerate(rules):
        sure = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.probe or rule.pattern)
        spans.append(F.when(sure, _spans(rule, order)).otherwise(none))
    return joined.select("row.*", F.array_sort(F.concat(*spans)).alias(name))


def mask_secrets(df: DataFrame, text: str = "text", secrets: str = "secrets", mask: str = "[SECRET]") -> DataFrame:
    """``df`` with ``mask`` in place of every stretch of ``text`` that spans in ``secrets`` cover."""
    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]  # an overlapping span only lengthens the stretch before it
        between = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"]).alias("out"))

    masked = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return df.withColumn(text, F.when(F.size(secrets) > 0, masked).otherwise(F.col(text)))
