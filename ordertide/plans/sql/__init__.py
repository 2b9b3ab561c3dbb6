"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify job output.

The statements read an export's tables by name, such as `lake_orders` and `topic_orders`. They
share no code with the jobs and are not designed to scale.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

# Regexes for strict JSON tokens. DuckDB's own parser is lenient but rejects trailing text.
_JSON_WHITESPACE = r"[ \t\r\n]*"
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_JSON_SCALAR_PATTERN = (
    _JSON_STRING_PATTERN
    + r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
)


def names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Return the self-contained SQL statement for the query `name`."""
    return with_views((_SQL_DIR / f"{name}.sql").read_text())


def with_views(query: str) -> str:
    """Prepend the shared views that `query` depends on as CTEs."""
    views, ctes = _load_views(), {}

    def collect_ctes(sql: str) -> None:
        for name, view_sql in views.items():
            if name not in ctes and re.search(rf"\b(FROM|JOIN) {name}\b", sql):
                collect_ctes(view_sql)
                ctes[name] = f"{name} AS MATERIALIZED (\n{view_sql})"

    collect_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


def _load_views() -> dict[str, str]:
    views = {
        file.stem: file.read_text() for file in sorted(_SQL_DIR.glob("views/*.sql"))
    }
    timed_orders_template = views.pop("timed_orders")
    for orders_table in ("lake_orders", "sent_orders"):
        views[f"timed_{orders_table}"] = timed_orders_template.replace(
            "$orders", orders_table
        )
    member_pattern = _json_member_pattern(_json_value_pattern(depth=3))
    views["message_members"] = (
        views["message_members"]
        .replace(
            "$json_object",
            "^"
            + _JSON_WHITESPACE
            + _json_container_pattern(r"\{", member_pattern, r"\}"),
        )
        .replace("$json_member", member_pattern)
    )
    return views


def _json_value_pattern(depth: int) -> str:
    """Build a regex that matches JSON values nested at most `depth` levels deep."""
    if depth == 0:
        return f"(?:{_JSON_SCALAR_PATTERN})"
    inner = _json_value_pattern(depth - 1)
    containers = [
        _json_container_pattern(r"\[", inner, r"\]"),
        _json_container_pattern(r"\{", _json_member_pattern(inner), r"\}"),
    ]
    return f"(?:{'|'.join([_JSON_SCALAR_PATTERN, *containers])})"


def _json_member_pattern(value: str) -> str:
    return f"{_JSON_STRING_PATTERN}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{value}"


def _json_container_pattern(opening: str, item: str, closing: str) -> str:
    return f"{opening}{_JSON_WHITESPACE}(?:{item}{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}{item}{_JSON_WHITESPACE})*)?{closing}"
