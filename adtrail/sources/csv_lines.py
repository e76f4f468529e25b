"""Headerless, quoted CSV lines of ``id,agent``, decoded into a typed schema.

A well-formed line holds exactly two fields: an id (an optional '-' and
digits that fit 64 bits, no spaces) and an agent that is either unquoted (no
quote or comma) or enclosed in double quotes with '""' standing for one quote.
The decoder is a single anchored regular expression, so validation and
decoding are one JVM-side projection per line; agent text is kept byte for
byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a decoded line.
AGENT_CSV_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("user_agent", T.StringType())])

# id, comma, then a quoted field ("" escapes a quote) or an unquoted field.
# Possessive quantifiers keep matching linear on very long agents.
_LINE = r'^(-?[0-9]+),(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))\z'


def decode_csv_line(line) -> F.Column:
    """``struct<id bigint, user_agent string, malformed boolean>`` for one CSV line."""
    line = F.col(line) if isinstance(line, str) else line
    matched = line.rlike(_LINE)
    raw_id = F.regexp_extract(line, _LINE, 1)
    parsed_id = raw_id.try_cast("bigint")
    quoted = line.rlike(r'^-?[0-9]+,"')
    agent = F.when(
        quoted, F.replace(F.regexp_extract(line, _LINE, 2), F.lit('""'), F.lit('"'))
    ).otherwise(F.nullif(F.regexp_extract(line, _LINE, 3), F.lit("")))
    ok = matched & parsed_id.isNotNull()
    return F.struct(
        F.when(ok, parsed_id).alias("id"),
        F.when(ok, agent).alias("user_agent"),
        (~ok).alias("malformed"),
    )


def read_csv_typed(lines: DataFrame, line_col: str = "line", key_col: str = "line_id") -> DataFrame:
    """Every non-empty line decoded to ``id`` and ``user_agent``, with a ``malformed`` flag."""
    rows = lines.where(F.col(line_col) != "").select(key_col, decode_csv_line(line_col).alias("r"))
    return rows.select(
        key_col,
        F.col("r.id").cast(AGENT_CSV_SCHEMA["id"].dataType).alias("id"),
        F.col("r.user_agent").cast(AGENT_CSV_SCHEMA["user_agent"].dataType).alias("user_agent"),
        F.col("r.malformed").alias("malformed"),
    )


def read_csv_valid_rows(lines: DataFrame, line_col: str = "line", observation: Observation | None = None) -> DataFrame:
    """Only the lines that decode to an id and an agent.

    Skipped lines (malformed or empty) are counted without an extra pass: pass
    an :class:`~pyspark.sql.Observation` and read ``skipped_lines`` and
    ``read_lines`` from it after the first action on the result.
    """
    decoded = lines.select(decode_csv_line(line_col).alias("r"), (F.col(line_col) == "").alias("empty"))
    if observation is not None:
        decoded = decoded.observe(
            observation,
            F.count(F.lit(1)).alias("read_lines"),
            F.count_if(F.col("r.malformed") | F.col("empty")).alias("skipped_lines"),
        )
    return decoded.where(~F.col("r.malformed") & ~F.col("empty")).select(
        F.col("r.id").alias("id"), F.col("r.user_agent").alias("user_agent")
    )
