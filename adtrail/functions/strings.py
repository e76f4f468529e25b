"""String cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends by cleaning: every code point up to U+0020
# (space, tab, newline and the other control characters), as Java's trim does.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Texts that stand for "no value" after trimming; compared case-sensitively.
EMPTY_SENTINELS = ("", "[]", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends of a string."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def clean_string(c: Column | str) -> Column:
    """Trim control and space characters; turn '', '[]' and 'null' into NULL."""
    t = strip_blanks(c)
    return F.when(~t.isin(*EMPTY_SENTINELS), t)


def pad_int(c: Column | str, width: int = 2) -> Column:
    """Format an integer as at least ``width`` digits ('07'); NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%0{width}d", c))


def to_json_or_null(c: Column | str) -> Column:
    """JSON text of an array or map column; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.to_json(c))


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse date text strictly; text that is not a real date gives NULL."""
    return F.try_to_date(_col(c), fmt)
