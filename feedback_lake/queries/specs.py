"""Load the reference SQL that defines each query's expected result.

A file may begin with `-- uses: a, b` to include `a.sql` and `b.sql` as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _with_prerequisites(name: str) -> list[str]:
    header = re.match(r"-- uses: (.+)", _files()[name])
    dependencies = header[1].split(", ") if header else []
    return [
        *dict.fromkeys(cte for dep in dependencies for cte in _with_prerequisites(dep)),
        name,
    ]


def build_statement(name: str) -> str:
    """Build a self-contained query for `<name>.sql` over views named after the input tables."""
    ctes = [f"{cte} AS (\n{_files()[cte]})" for cte in _with_prerequisites(name)]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
