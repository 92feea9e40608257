"""Reference implementations of the reports in plain DuckDB SQL, used by the tests.

``<report>.sql`` references the input tables by name, and a ``$part`` placeholder expands to the
common table expressions in ``_part.sql``. The queries favour readability over scalability.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDER = resources.files(__name__)


def names() -> list[str]:
    """Return the sorted names of the reports that have a reference query."""
    filenames = (entry.name for entry in _FOLDER.iterdir())
    return sorted(
        n.removesuffix(".sql") for n in filenames if n.endswith(".sql") and n[0] != "_"
    )


def read_statement(name: str) -> str:
    """Return a report's SQL statement with all placeholders expanded."""
    template = _FOLDER.joinpath(f"{name}.sql").read_text("utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)", lambda match: read_statement(f"_{match[1]}"), template
    )
