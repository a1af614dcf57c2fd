"""Reference SQL specs that define the expected query results.

Each `<name>.sql` file is stored next to its implementation and expresses the same logic as simply
as possible, ignoring scalability. Specs run on DuckDB against views named after the input tables.

`{{ a }}` expands to the spec or table `a`. `{{ a with b = c }}` does the same, but substitutes `c`
for every `{{ b }}` that `a` reads.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{ (\w+)([^}]*)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec exists for `name`."""
    return name in _load_statements()


def render_spec_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Return the SQL for the named spec with all placeholders expanded."""
    overrides = overrides or {}

    def resolve(ref: str, scope: Mapping[str, str]) -> str:
        return overrides.get(ref) or (
            f"({render_spec_sql(ref, scope)})" if has_spec(ref) else ref
        )

    def expand_placeholder(match: re.Match) -> str:
        pairs = re.findall(r"(\w+) = (\w+)", match[2])
        return resolve(
            match[1], {**overrides, **{a: resolve(b, overrides) for a, b in pairs}}
        )

    return _PLACEHOLDER.sub(expand_placeholder, _load_statements()[name])
