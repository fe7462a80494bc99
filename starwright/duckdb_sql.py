"""Reference queries in DuckDB SQL, used to validate the results of the Spark jobs.

Each package keeps its statements in a ``sql`` folder. They read the input tables as views of the same
names. ``{{package/name}}`` includes another file, and ``{{package/name x}}`` also substitutes x for its ``$value``.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+) ?(.*?)\}\}")


def render_statement(name: str, value: str = "") -> str:
    """Render a SQL template such as ``"flights/top_destinations"``, expanding its includes."""
    package, stem = name.split("/")
    lines = (
        files(f"starwright.{package}")
        .joinpath("sql", f"{stem}.sql")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    sql = "\n".join(line for line in lines if not line.startswith("--")).replace(
        "$value", value
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({render_statement(*match.groups())})", sql
    )
