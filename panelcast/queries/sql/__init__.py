"""Reference DuckDB SQL for the jobs with exact, deterministic results.

Each file is named for what it computes. A `{name}` placeholder expands to the query in `name.sql`.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a SQL statement and expand its placeholders. It expects the input tables as views."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def load_statements() -> dict[str, str]:
    names = sorted(
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        name: load_statement(name)
        for name in (name.removesuffix(".sql") for name in names)
    }
