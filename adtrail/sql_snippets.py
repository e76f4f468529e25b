"""Fragments for the DuckDB reference SQL kept beside the queries.

The reference statements restate what a query returns in plain SQL over the
same tables (registered as views under their table names), for tests.
"""

from __future__ import annotations


def clean_sql(expr: str) -> str:
    """Trim code points up to U+0020 at both ends; '', '[]' and 'null' become NULL."""
    t = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"(CASE WHEN {t} IN ('', '[]', 'null') THEN NULL ELSE {t} END)"


def date_sql(expr: str) -> str:
    """Strict yyyy-MM-dd text to DATE; anything else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)")


def latest_run_filter(partition: str) -> str:
    """Window test keeping only rows of the latest export run of each partition."""
    return (f"export_id = first_value(export_id) OVER (PARTITION BY {partition} "
            f"ORDER BY exported_at DESC, export_id DESC)")


def strip_sql(expr: str) -> str:
    """Remove code points up to U+0020 at both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def parsed_query_sql(source: str, q: str = "url_params") -> str:
    """Rows of ``source`` with the query-string parse of column ``q``: ``blank`` (no
    parameters), ``malformed`` and ``pairs`` (a list of [key, value] lists)."""
    return f"""
    SELECT *,
           ({q} IS NULL OR length({strip_sql(q)}) <= 1) AS blank,
           list_filter(string_split({q}, '?'), lambda x: x <> '') AS _pieces
    FROM {source}
    """


def query_fields_sql(source: str, keys: tuple[str, ...], q: str = "url_params") -> str:
    """``source`` plus ``malformed`` and one column per key of the parsed query ``q``."""
    split = f"""
    SELECT *, list_transform(string_split(_pieces[-1], '&'), lambda e: string_split({strip_sql('e')}, '=')) AS _pairs
    FROM ({parsed_query_sql(source, q)})
    """
    checked = f"""
    SELECT *,
           NOT blank AND NOT (len(_pieces) > 0
                              AND list_bool_and(list_transform(_pairs, lambda p: len(p) = 2))
                              AND len(list_distinct(list_transform(_pairs, lambda p: p[1]))) = len(_pairs)) AS malformed
    FROM ({split})
    """
    cols = ", ".join(
        f"CASE WHEN blank OR malformed THEN NULL ELSE (list_filter(_pairs, lambda p: p[1] = '{k}'))[1][2] END AS {k}"
        for k in keys
    )
    return f"SELECT * EXCLUDE (_pieces, _pairs), {cols} FROM ({checked})"


def integer_text_sql(expr: str) -> str:
    """Integer from text: trimmed, optional sign, digits, optional fraction dropped; else NULL."""
    t = strip_sql(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
            f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END)")


def section_sql(path: str, client: str = "'any'") -> str:
    """Site section of a path expression by the ordered rules, cleaned."""
    s = f"string_split({path}, '/')"
    v = f"""(CASE WHEN {clean_sql(f'{s}[1]')} IS NOT NULL THEN NULL
          WHEN {s}[2] = 'account' THEN {s}[3]
          WHEN {s}[2] = 'marketplace'
               AND regexp_full_match(split_part({s}[3], '-', 1), '[\\x00-\\x20]*[+-]?[0-9]+[\\x00-\\x20]*')
               AND {s}[4] IS NOT NULL THEN 'marketplace:' || {s}[4]
          WHEN {s}[2] = 'alpha-picks' AND {s}[3] IS NOT NULL THEN 'alpha-picks:' || {s}[3]
          WHEN {s}[2] = 'https:' THEN {s}[5]
          WHEN {path} = '/' THEN 'home'
          WHEN {path} IS NULL AND starts_with({client}, 'Mobile Apps') THEN 'home'
          ELSE {s}[2] END)"""
    return clean_sql(v)
