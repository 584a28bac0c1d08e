"""DuckDB SQL reference implementations of some text queries, not designed to scale."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql``, which queries ``documents`` and ``benchmark``."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
