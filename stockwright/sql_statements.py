"""Build DuckDB statements from the ``.sql`` files stored alongside the queries.

Each file defines one result independently of the Spark code, and the tests compare the two. A file
declares its dependencies in a ``-- uses:`` line. It can parse raw cells with the
``cell_text(column)``, ``cell_number(column)`` and ``cell_date(column)`` macros.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

CELL_TEXT_SQL = """(CASE WHEN $c NOT IN (
    '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN $c END)"""

CELL_NUMBER_SQL = r"""(CASE
    WHEN regexp_full_match(replace($t, ',', '.'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     AND isfinite(TRY_CAST(replace($t, ',', '.') AS DOUBLE))
    THEN TRY_CAST(replace($t, ',', '.') AS DOUBLE) END)"""

CELL_DATE_SQL = r"""(CASE
    WHEN NOT regexp_full_match($t, '[\d./-]+( ([01]\d|2[0-3])(:[0-5]\d){1,2})?')
      OR contains($t, '0000') THEN NULL
    WHEN regexp_matches($t, '^\d{4}-\d\d-\d\d( |$)') THEN TRY_CAST(left($t, 10) AS DATE)
    WHEN regexp_matches($t, '^\d\d?\D\d\d?\D\d{4}( |$)')
    THEN try_strptime(split_part($t, ' ', 1), ['%d/%m/%Y', '%d.%m.%Y', '%d-%m-%Y'])::DATE END)"""

_CELL_SQL_TEMPLATES = {
    "text": CELL_TEXT_SQL,
    "number": CELL_NUMBER_SQL,
    "date": CELL_DATE_SQL,
}
_TRIM_SQL = "trim($c, ' ' || chr(9) || chr(10) || chr(13))"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_cell_macro(call: re.Match[str]) -> str:
    return _CELL_SQL_TEMPLATES[call[1]].replace("$t", _TRIM_SQL).replace("$c", call[2])


def _add_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            if dependency not in ctes:
                _add_with_dependencies(dependency, ctes)
    ctes[name] = re.sub(r"cell_(text|number|date)\(([\w.]+)\)", _expand_cell_macro, sql)


def names() -> list[str]:
    """Return the sorted names of all available SQL statements."""
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement for ``name`` that runs against views of the raw tables."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
