"""Fragments of DuckDB SQL shared by the statements that state what each job returns.

The jobs themselves run on Spark; these statements are an independent second account of the
same rules (page envelopes, the loaders' normal form, narrative and record date parsing), run
by DuckDB over the same tables in the tests.
"""

from __future__ import annotations

# The record list of every page: a bare list, else the first of rows, data, records that is a list.
PAGE_LISTS_SQL = """
WITH parsed AS (
  SELECT feed, capture_id, fetched_at, page, status,
         CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
  FROM feed_pages)
SELECT feed, capture_id, fetched_at, page, status,
       CASE WHEN json_type(doc) = 'ARRAY' THEN doc
            WHEN json_type(doc) = 'OBJECT' THEN
              CASE WHEN json_type(doc, '$.rows') = 'ARRAY' THEN json_extract(doc, '$.rows')
                   WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data')
                   WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_extract(doc, '$.records') END
       END AS items
FROM parsed
"""


# Whitespace the loaders strip and collapse: Unicode whitespace plus the separators 0x1C-0x1F.
_WS_SQL = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def norm_sql(expr: str) -> str:
    """The loader normal form of a text field in DuckDB SQL."""
    up = f"replace(replace(replace(upper(coalesce({expr}, '')), '<BR>', ' '), '<BR/>', ' '), '&NBSP;', ' ')"
    return strip_sql(f"regexp_replace({up}, '{_WS_SQL}+', ' ', 'g')")


# Narrative time formats as (shape that must match wholly, strptime format), in order.
_NARRATIVE_FORMATS_SQL = (
    (r"\d{1,2}:\d{1,2},\s+\d{1,2}/\d{1,2}/\d{4}", "%H:%M, %m/%d/%Y"),
    (r"\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{1,2}:\d{1,2}\s+[AaPp][Mm]", "%m/%d/%Y %I:%M:%S %p"),
    (r"\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{1,2}\s+[AaPp][Mm]", "%m/%d/%Y %I:%M %p"),
    (r"\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{1,2}", "%m/%d/%Y %H:%M"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
)


def _formats_sql(expr: str, formats) -> str:
    arms = [f"CASE WHEN regexp_full_match({expr}, '{shape}') THEN try_strptime({expr}, '{fmt}') END"
            for shape, fmt in formats]
    return "coalesce(" + ", ".join(arms) + ")"


def narrative_time_sql(col: str) -> str:
    """DuckDB SQL of the event time in narrative column ``col`` (null when no rule parses)."""
    rules = [r"Reported:\s*(.+?)\.", r"and\s+(.+?)\.", r"on\s+(.+?)\."]
    arms = [f"CASE WHEN regexp_matches({col}, '{rx}') THEN "
            f"{_formats_sql(strip_sql(f'regexp_extract({col}, {chr(39)}{rx}{chr(39)}, 1)'), _NARRATIVE_FORMATS_SQL)} END"
            for rx in rules]
    on_at = r"(?i)On\s+(.+?)\s+at\s+(.+?)(?:\.|$)"
    joined = (f"{strip_sql(f'regexp_extract({col}, {chr(39)}{on_at}{chr(39)}, 1)')} || ' ' || "
              f"{strip_sql(f'regexp_extract({col}, {chr(39)}{on_at}{chr(39)}, 2)')}")
    arms.append(f"CASE WHEN regexp_matches({col}, '{on_at}') THEN {_formats_sql(joined, _NARRATIVE_FORMATS_SQL)} END")
    return "coalesce(" + ", ".join(arms) + ")"


# Record date formats as (shape that must match wholly, strptime format), in order.
_RECORD_FORMATS_SQL = (
    (r"\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{1,2}:\d{1,2}\s+[AaPp][Mm]", "%m/%d/%Y %I:%M:%S %p"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    (r"\d{4}\d{1,2}\d{1,2}", "%Y%m%d"),
    (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
)


def record_date_sql(expr: str) -> str:
    """DuckDB SQL of the loader date parse of text ``expr``."""
    zoned = (f"CASE WHEN {expr} LIKE '%Z%' AND regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
             f"THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END")
    return f"CASE WHEN {expr} <> '' THEN coalesce({zoned}, {_formats_sql(expr, _RECORD_FORMATS_SQL)}) END"


