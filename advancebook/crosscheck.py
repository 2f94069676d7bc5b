"""Reference DuckDB queries for cross-checking the results of the Spark jobs.

Each query's reference SQL is in ``sql/<query>.sql`` in its package. It runs against views named
after the input tables and favours obvious correctness over speed. Macros keep it readable:

* ``$fold(text)``, ``$date(text)`` and ``$pct(part, whole)`` expand to scalar expressions.
* ``$name`` expands to the shared subquery in ``sources/sql/<name>.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

from advancebook.functions.text import (
    ACCENTED_LETTERS,
    BASE_LETTERS,
    WINDOWS_1252_CHARACTERS,
)

_WINDOWS_1252_CODE_POINTS = ", ".join(
    str(ord(char)) for char in WINDOWS_1252_CHARACTERS.values()
)

_SQL_MACROS = {
    "fold": f"upper(translate({{0}}, '{ACCENTED_LETTERS}', '{BASE_LETTERS}'))",
    "date": r"""CASE WHEN regexp_full_match({0}, ' *\d\d?/\d\d?/\d\d\d\d *')
        AND {0} NOT LIKE '%/0000%' THEN try_strptime(trim({0}, ' '), '%d/%m/%Y')::DATE END""",
    "fee": "(CASE WHEN {0} >= DATE '2021-05-15' THEN 75 ELSE 50 END)::DECIMAL(15, 2)",
    "total": "coalesce(sum({0}), 0)::DECIMAL(25, 2)",
    # DuckDB divides decimals as doubles, so use integer arithmetic in millionths of a percent.
    "pct": """((sign({0}) * sign({1}) * (
        ((abs({0}) * 100)::HUGEINT * 200000000 + (abs({1}) * 100)::HUGEINT)
        // nullif((abs({1}) * 200)::HUGEINT, 0)))::DECIMAL(30, 0) * 0.000001)::DECIMAL(26, 6)""",
    "whole": r"CASE WHEN regexp_full_match({0}, ' *[+-]?\d+ *') THEN try_cast({0} AS BIGINT) END",
    "cents": r"""CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN try_cast(try_cast({0} AS DECIMAL(38, 2)) AS DECIMAL(15, 2)) END""",
    "decode": f"""array_to_string([chr(if(byte < 128, byte, [{_WINDOWS_1252_CODE_POINTS}][byte - 127]))
        FOR byte IN [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex({{0}}), '..')]], '')""",
}

_MACRO_PATTERN = re.compile(r"\$(\w+)(?:\(([^()]*)\))?")


def get_crosscheck_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None if it cannot be expressed in SQL."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        expand_macros(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_macros(sql: str) -> str:
    """Return ``sql`` with its macros expanded."""

    def expand_match(match: re.Match) -> str:
        name, arguments = match.groups()
        if arguments is not None:
            return _SQL_MACROS[name].format(*arguments.split(","))
        subquery_file = files("advancebook.sources") / "sql" / f"{name}.sql"
        return f"(\n{expand_macros(subquery_file.read_text(encoding='utf-8'))})"

    return _MACRO_PATTERN.sub(expand_match, sql)
