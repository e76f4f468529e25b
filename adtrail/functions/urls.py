"""URL expressions: query-string parsing, path and query split, site sections
and campaign attribution.  All are built-in Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.strings import clean_string, strip_blanks

# Key that carries the raw text of a query string that does not parse.
MALFORMED_KEY = "url_params_row"

# Query keys promoted to their own attribution columns.
UTM_KEYS = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content")
SOURCE_KEY = "source"
TRAFFIC_SOURCE_COLUMN = "traffic_source_param"
PROMOTED_KEYS = (SOURCE_KEY, TRAFFIC_SOURCE_COLUMN) + UTM_KEYS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A query piece whose every '&'-separated entry holds exactly one '='.
_WELL_FORMED_PIECE = r"^[^&=]*+=[^&=]*+(?:&[^&=]*+=[^&=]*+)*+\z"
_BLANKS = r"[\x00-\x20]"


def parse_query(q: Column | str) -> Column:
    """Parse query text into ``struct<params: map<string,string>, malformed: boolean>``.

    NULL text, or text whose trim is empty or one character, gives NULL params.
    Otherwise the last non-empty '?'-separated piece is split on '&'; each entry
    is trimmed and must hold exactly one '='; keys must be distinct.  Anything
    else is malformed and gives the single pair ``url_params_row -> q``.
    Nothing is percent-decoded and keys keep their case.

    Built from code-generated string functions: the piece is validated by one
    regular expression, its entries are trimmed by rewriting the blanks around
    each '&', and the map is built by ``str_to_map`` only once keys are known
    to be distinct.
    """
    q = _col(q)
    trimmed = strip_blanks(q)
    piece = F.regexp_extract(q, r"([^?]+)\?*\z", 1)
    entries = strip_blanks(F.regexp_replace(piece, f"{_BLANKS}*&{_BLANKS}*", "&"))
    keys = F.regexp_extract_all(entries, F.lit(r"(?:^|&)([^&=]*)="), 1)
    well_formed = (
        (piece != "")
        & entries.rlike(_WELL_FORMED_PIECE)
        & (F.size(F.array_distinct(keys)) == F.size(keys))
    )
    parsed = F.str_to_map(entries, F.lit("&"), F.lit("="))
    blank = q.isNull() | (F.length(trimmed) <= 1)
    return (
        F.when(blank, F.struct(F.lit(None).cast("map<string,string>").alias("params"), F.lit(False).alias("malformed")))
        .when(well_formed, F.struct(parsed.alias("params"), F.lit(False).alias("malformed")))
        .otherwise(F.struct(F.create_map(F.lit(MALFORMED_KEY), q).alias("params"), F.lit(True).alias("malformed")))
    )


def query_fields(q: Column | str, keys) -> dict[str, Column]:
    """``malformed`` and the values of ``keys`` of a query string, without building its map.

    Same rules as :func:`parse_query`: a key is NULL when the text is blank or
    malformed or the key is absent.  Cheaper than the map when only a few keys
    are read, as in attribution and traffic rollups.
    """
    q = _col(q)
    piece = F.regexp_extract(q, r"([^?]+)\?*\z", 1)
    entries = strip_blanks(F.regexp_replace(piece, f"{_BLANKS}*&{_BLANKS}*", "&"))
    key_list = F.regexp_extract_all(entries, F.lit(r"(?:^|&)([^&=]*)="), 1)
    blank = q.isNull() | (F.length(strip_blanks(q)) <= 1)
    well_formed = (
        (piece != "") & entries.rlike(_WELL_FORMED_PIECE) & (F.size(F.array_distinct(key_list)) == F.size(key_list))
    )
    usable = ~blank & well_formed
    out = {"malformed": ~blank & ~well_formed}
    for k in keys:
        at = f"(?:^|&){re.escape(k)}="
        out[k] = F.when(usable & entries.rlike(at), F.regexp_extract(entries, at + "([^&]*)", 1))
    return out


def query_params(q: Column | str) -> Column:
    """Parsed query map (see :func:`parse_query`)."""
    return parse_query(q)["params"]


def url_path(url: Column | str, marker: str = ".com") -> Column:
    """Everything after the last ``marker`` in the URL ('' when absent), query included."""
    url = _col(url)
    return F.when(F.instr(url, marker) > 0, F.substring_index(url, marker, -1)).when(url.isNotNull(), F.lit(""))


def url_query(url: Column | str) -> Column:
    """Text between the first and second '?' of the URL; NULL without a '?'."""
    url = _col(url)
    return F.when(F.instr(url, "?") > 0, F.get(F.split(url, r"\?", -1), 1))


def url_section(path: Column | str, client_type: Column | str | None = None) -> Column:
    """Site section of a page path by ordered rules (first match wins).

    ``s`` is the path split on '/'.  When the cleaned ``s[0]`` is not NULL the
    section is NULL.  Otherwise: ``/account/X`` gives X; ``/marketplace/N-.../X``
    with a whole number N gives 'marketplace:X'; ``/alpha-picks/X`` gives
    'alpha-picks:X'; ``/https:/...`` gives the fourth piece; '/' gives 'home';
    a NULL path from a 'Mobile Apps' client gives 'home'; else ``s[1]``.  The
    result is cleaned.
    """
    path = _col(path)
    client = F.lit("any") if client_type is None else _col(client_type)
    s = F.split(path, "/", -1)

    def part(i: int) -> Column:
        return F.get(s, i)

    head_number = F.split(part(2), "-", 2).getItem(0).rlike(r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*$")
    section = (
        F.when(clean_string(part(0)).isNotNull(), F.lit(None).cast("string"))
        .when(part(1) == "account", part(2))
        .when((part(1) == "marketplace") & head_number & part(3).isNotNull(), F.concat(F.lit("marketplace:"), part(3)))
        .when((part(1) == "alpha-picks") & part(2).isNotNull(), F.concat(F.lit("alpha-picks:"), part(2)))
        .when(part(1) == "https:", part(4))
        .when(path == "/", F.lit("home"))
        .when(path.isNull() & client.startswith("Mobile Apps"), F.lit("home"))
        .otherwise(part(1))
    )
    return clean_string(section)


def sorted_json(m: Column | str) -> Column:
    """Compact JSON text of a string map with keys in ascending code-point order."""
    m = _col(m)
    return F.when(m.isNotNull(), F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m)))))


def drop_keys(m: Column | str, keys) -> Column:
    """The map without the given keys."""
    keys = list(keys)
    return F.map_filter(_col(m), lambda k, v: ~k.isin(*keys))


def leftover_params_json(params: Column | str) -> Column:
    """Sorted JSON of the query keys not promoted to attribution columns ('{}' when none)."""
    return sorted_json(drop_keys(params, PROMOTED_KEYS))


def overlay_maps(base: Column | str, top: Column | str) -> Column:
    """Union of two maps, ``top`` winning on shared keys; NULL only when both are NULL."""
    base, top = _col(base), _col(top)
    empty = F.create_map().cast("map<string,string>")
    merged = F.map_concat(
        F.map_filter(F.coalesce(base, empty), lambda k, v: ~F.array_contains(F.map_keys(F.coalesce(top, empty)), k)),
        F.coalesce(top, empty),
    )
    return F.when(base.isNull() & top.isNull(), F.lit(None).cast("map<string,string>")).otherwise(merged)


def attribution_columns(parsed: Column) -> dict[str, Column]:
    """Attribution columns from a :func:`parse_query` struct."""
    params = parsed["params"]
    cols = {
        MALFORMED_KEY: F.when(parsed["malformed"], params[MALFORMED_KEY]),
        SOURCE_KEY: params[SOURCE_KEY],
        TRAFFIC_SOURCE_COLUMN: params[SOURCE_KEY],
    }
    for k in UTM_KEYS:
        cols[k] = params[k]
    return cols
