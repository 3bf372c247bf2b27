"""Helpers for spreadsheet-style column names, which may contain spaces, slashes and dots."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate


def col(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def as_name_list(names: str | Iterable[str]) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def unused_prefix(names: Iterable[str]) -> str:
    """Return an underscore prefix that none of `names` starts with, to avoid collisions with temporary columns."""
    return "_" * (
        1 + max((len(name) - len(name.lstrip("_")) for name in names), default=0)
    )


def clean_name(name: str) -> str:
    """Replace each space and slash with an underscore, without trimming or changing case."""
    return name.replace(" ", "_").replace("/", "_")


def clean_header(header: Column) -> Column:
    """Apply the `clean_name` replacements to a column of header strings."""
    return translate(header, " /", "__")


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise `ValueError` on duplicate column names, comparing case-insensitively as Spark does."""
    seen = set()
    for name in names:
        if name.lower() in seen:
            raise ValueError(f"More than one column would be named {name!r}")
        seen.add(name.lower())
