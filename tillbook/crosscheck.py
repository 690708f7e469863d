"""Reference implementations of the jobs and reports in plain DuckDB SQL.

Each ``.sql`` file sits next to the code it checks and computes the same result directly, without
the pre-aggregation that the Spark plans need. It can reference the raw sheets, their typed views
(``typed_<sheet>``), the relations in ``operators/shared_relations.sql``, other files as
``{{name}}``, and the run time as ``$run_time``. The tests compare the Spark and SQL results;
nothing else requires DuckDB.
"""

import re
from datetime import datetime
from pathlib import Path

from tillbook.clock import DEFAULT_RUN_TIME
from tillbook.functions import cells
from tillbook.sources.schemas import SHEETS, Sheet

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_SHARED_SQL_FILE = _SQL_FILES.pop("shared_relations")

# DuckDB templates that trim a cell and then parse it by type. @ is the column placeholder.
_TRIM_SQL = (
    r"nullif(regexp_replace(@, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')"
)
_CAST_SQL_BY_PARSER = {
    cells.text: "@",
    cells.number: r"""CASE
        WHEN regexp_full_match(@, '[+-]?((\d+|\d{1,3}(,\d{3})+)(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(replace(@, ',', '') AS DECIMAL(14, 4))::DECIMAL(19, 4) END""",
    cells.timestamp: r"""CASE
        WHEN regexp_full_match(@, '\d\d?/\d\d?/(19|20)\d\d( \d\d?:\d\d(:\d\d)?)?')
        THEN try_strptime(@, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
        WHEN regexp_full_match(@, '(19|20)\d\d-\d\d-\d\d( \d\d:\d\d(:\d\d)?)?')
        THEN try_strptime(@, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END""",
    cells.date: r"""CASE WHEN regexp_full_match(@, '\d\d?/\d\d?/(19|20)\d\d')
        THEN try_strptime(@, '%d/%m/%Y')::DATE END""",
}


def names() -> list[str]:
    """Return the sorted names of the available reference queries."""
    return sorted(_SQL_FILES)


def build_statement(name: str, run_time: datetime = DEFAULT_RUN_TIME) -> str:
    """Build a self-contained reference query over views named after the raw sheets."""
    return render_query(f"FROM {{{{{name}}}}}", run_time)


def render_query(query: str, run_time: datetime = DEFAULT_RUN_TIME) -> str:
    """Prepend the typed views and shared relations as CTEs, and expand the query's placeholders."""
    ctes = ",\n".join(
        [*map(_build_typed_view, SHEETS.values()), _SHARED_SQL_FILE.read_text("utf-8")]
    )
    statement = f"WITH {ctes}SELECT * FROM (\n{_expand_includes(query)}\n)"
    return statement.replace("$run_time", f"'{run_time}'::TIMESTAMP")


def _expand_includes(query: str) -> str:
    def render_include(match: re.Match) -> str:
        return f"(\n{_expand_includes(_SQL_FILES[match[1]].read_text('utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", render_include, query)


def _build_typed_view(sheet: Sheet) -> str:
    trim_exprs = ", ".join(
        f"{_TRIM_SQL.replace('@', name)} AS {name}" for name in sheet.cells
    )
    cast_exprs = ", ".join(
        f"{_CAST_SQL_BY_PARSER[parser].replace('@', name)} AS {name}"
        for name, parser in sheet.cells.items()
    )
    return (
        f"typed_{sheet.name} AS "
        f"(SELECT * REPLACE ({cast_exprs}) FROM (SELECT * REPLACE ({trim_exprs}) FROM {sheet.name}))"
    )
