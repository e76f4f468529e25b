"""Column-name case conversion, both as Python helpers (for building plans)
and as column expressions (for tables of names)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SNAKE_MARK = re.compile(r"([A-Z0-9])")
_CAMEL_MARK = re.compile(r"_([a-z0-9])")


def snake_name(name: str) -> str:
    """'_' before every ASCII capital and digit, which is lower-cased: costMicros -> cost_micros, p25 -> p_2_5."""
    return _SNAKE_MARK.sub(lambda m: "_" + m.group(1).lower(), name)


def camel_name(name: str) -> str:
    """Every '_' followed by a lower-case letter or digit becomes that character upper-cased."""
    return _CAMEL_MARK.sub(lambda m: m.group(1).upper(), name)


def snake_case(c: Column | str) -> Column:
    """Column form of :func:`snake_name`."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(
        F.array_join(
            F.transform(
                F.split(c, ""),
                lambda ch: F.when(ch.rlike("^[A-Z0-9]$"), F.concat(F.lit("_"), F.lower(ch))).otherwise(ch),
            ),
            "",
        ),
        "^$",
        "",
    )


def camel_case(c: Column | str) -> Column:
    """Column form of :func:`camel_name`.

    A '_' is dropped when the next character is [a-z0-9]; a character right after
    such a '_' is upper-cased.  Dropped characters are never '_' themselves, so
    the left-to-right scan has no overlapping matches.
    """
    c = F.col(c) if isinstance(c, str) else c
    n = F.length(c)

    def at(i: Column) -> Column:
        return F.substring(c, i, 1)

    def piece(i: Column) -> Column:
        ch = at(i)
        nxt = F.when(i < n, at(i + 1)).otherwise(F.lit(""))
        prev = F.when(i > 1, at(i - 1)).otherwise(F.lit(""))
        return (
            F.when((ch == "_") & nxt.rlike("^[a-z0-9]$"), F.lit(""))
            .when((prev == "_") & ch.rlike("^[a-z0-9]$"), F.upper(ch))
            .otherwise(ch)
        )

    return F.when(n == 0, c).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), n), piece), ""))
