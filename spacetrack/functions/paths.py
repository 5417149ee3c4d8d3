"""Column helpers for file paths of the form ``+GROUP/database/type/.../name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_name_of(path) -> Column:
    """Text after the first character up to the first ``/`` (all of it without one)."""
    return F.regexp_extract(_col(path), r"^.([^/]*)", 1)


def database_of(path) -> Column:
    """Lower-cased text between the first and second ``/``.

    NULL when the path has fewer than two slashes or that text is empty.
    """
    part = F.regexp_extract(_col(path), r"^[^/]*/([^/]*)/", 1)
    return F.nullif(F.lower(part), F.lit(""))


def slash_count(path) -> Column:
    p = _col(path)
    return (F.length(p) - F.length(F.regexp_replace(p, "/", ""))).cast("int")


def csv_path_field(path) -> Column:
    """The path without one leading ``+``, wrapped in double quotes."""
    return F.concat(F.lit('"'), F.regexp_replace(_col(path), r"^\+", ""), F.lit('"'))
