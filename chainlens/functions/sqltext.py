"""Helpers to write reference SQL (DuckDB dialect) for the jobs' own tests.

Each job that can be stated in SQL carries that statement as a constant beside
its code; the tests run it in DuckDB over the same Parquet tables and compare.
The parsing rules are written once here as SQL text builders so the SQL
statements spell out the same rules as the Spark expressions.
"""

from __future__ import annotations

from chainlens.functions.parsing import CURRENCY_WORDS, NULL_TOKENS, TRIM_CHARS

_WS = "[\\s\\x{00a0}]"


def sql_trim(x: str) -> str:
    chars = " || ".join(f"chr({ord(ch)})" for ch in TRIM_CHARS)
    return f"trim({x}, {chars})"


def sql_null_text(x: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in NULL_TOKENS)
    t = sql_trim(x)
    return f"(CASE WHEN {t} = '' OR {t} IN ({tokens}) THEN NULL ELSE {x} END)"


def sql_number(x: str) -> str:
    t = sql_trim(x)
    t = f"regexp_replace({t}, '^\\((.*)\\)$', '-\\1')"
    t = f"regexp_replace({t}, '[$,৳%]', '', 'g')"
    t = f"regexp_replace({t}, '(?i)\\b(" + "|".join(CURRENCY_WORDS) + f")\\b', '', 'g')"
    t = f"regexp_replace({t}, '{_WS}', '', 'g')"
    v = (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({t} AS DOUBLE) END)")
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def sql_date(x: str) -> str:
    t = sql_trim(x)
    layouts = [
        ("\\d{4}-\\d{2}-\\d{2}", "%Y-%m-%d"),
        ("\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}", "%Y-%m-%d %H:%M:%S"),
        ("\\d{1,2}/\\d{1,2}/\\d{4}", "%m/%d/%Y"),
        ("\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}", "%m/%d/%Y %H:%M"),
        ("\\d{1,2}-[A-Za-z]{3}-\\d{4}", "%d-%b-%Y"),
        ("\\d{4}/\\d{1,2}/\\d{1,2}", "%Y/%m/%d"),
        ("\\d{4}\\.\\d{1,2}\\.\\d{1,2}", "%Y.%m.%d"),
    ]
    whens = " ".join(
        f"WHEN regexp_full_match({t}, '{p}') THEN try_strptime({t}, '{f}')" for p, f in layouts
    )
    return f"(CASE {whens} ELSE NULL END)::TIMESTAMP"


def sql_flag(x: str) -> str:
    t = f"lower({sql_trim(x)})"
    return (f"(CASE WHEN {t} IN ('y','yes','1','true') THEN 1.0 "
            f"WHEN {t} IN ('n','no','0','false') THEN 0.0 END)::DOUBLE")


def with_views(sql: str, views: list[tuple[str, str]]) -> str:
    """Prefix named subqueries to a statement, merging with its own WITH clause."""
    head = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in views)
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {head},\n{body[4:].lstrip()}"
    return f"WITH {head}\n{body}"
