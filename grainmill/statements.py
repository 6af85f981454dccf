"""Reference DuckDB queries that define the expected output of jobs. They are not written to scale.

The queries live in the `sql` directories next to the jobs. A query can include another as `{{name}}`.
Names of queries used only as includes start with an underscore.
"""

import re
from collections.abc import Sequence
from importlib import resources

_PACKAGES = ("grainmill.plans", "grainmill.streaming")


def sql_statements(packages: Sequence[str] = _PACKAGES) -> dict[str, str]:
    """Return the reference queries keyed by job name. They read from views named after the input tables."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for package in packages
        for file in (resources.files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {
        name: render(name) for name in sorted(templates) if not name.startswith("_")
    }
