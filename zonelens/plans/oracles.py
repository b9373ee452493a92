"""DuckDB statements that state what the queries return, over views named like the tables.

Each statement lives in ``sql/<query>.sql`` beside the queries.  Files whose
name starts with ``_`` are shared sub-queries, spliced in where a statement
writes ``{{name}}``; ``{{strict(col)}}`` and ``{{flex(col)}}`` expand to the
strict and the flexible time parse of a text column.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# White space as Python's str.isspace sees it, for RE2.
_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"
_DF = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}"
_DFS = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}"
_ISO = r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}"
_ISOS = r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}"


def strict_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{_DF}') THEN try_strptime({col}, '%d/%m/%Y %H:%M') END)"


def trimmed_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def flex_sql(col: str) -> str:
    t = trimmed_sql(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DF}') THEN try_strptime({t}, '%d/%m/%Y %H:%M') "
        f"WHEN regexp_full_match({t}, '{_DFS}') THEN try_strptime({t}, '%d/%m/%Y %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '{_ISO}') THEN try_strptime({t}, '%Y-%m-%d %H:%M') "
        f"WHEN regexp_full_match({t}, '{_ISOS}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)"
    )


def form_sql(col: str) -> str:
    t = trimmed_sql(col)
    return (
        f"(CASE WHEN try_strptime({t}, '%d/%m/%Y %H:%M') IS NOT NULL AND regexp_full_match({t}, '{_DF}') THEN 'day_first' "
        f"WHEN regexp_full_match({t}, '{_DFS}') AND try_strptime({t}, '%d/%m/%Y %H:%M:%S') IS NOT NULL THEN 'day_first_seconds' "
        f"WHEN (regexp_full_match({t}, '{_ISO}') AND try_strptime({t}, '%Y-%m-%d %H:%M') IS NOT NULL) "
        f"OR (regexp_full_match({t}, '{_ISOS}') AND try_strptime({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'iso' END)"
    )


_CALLS = {"strict": strict_sql, "flex": flex_sql, "form": form_sql, "trimmed": trimmed_sql}


def expand(text: str, depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("shared sub-queries nest too deeply")

    def call(m):
        return _CALLS[m.group(1)](m.group(2).strip())

    def frag(m):
        return "(" + expand((SQL_DIR / f"_{m.group(1)}.sql").read_text(), depth + 1) + ")"

    text = re.sub(r"\{\{(strict|flex|form|trimmed)\(([^)]*)\)\}\}", call, text)
    return re.sub(r"\{\{([a-z_]+)\}\}", frag, text)


def oracle_statements() -> dict[str, str]:
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
