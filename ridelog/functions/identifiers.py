"""Safe identifiers from free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_identifier(label: Column, default: str = "unnamed") -> Column:
    """Each maximal run of characters other than ASCII letters, digits, dot,
    underscore and dash becomes one dash; edge dashes go; empty becomes
    ``default``. Case is kept."""
    dashed = F.regexp_replace(label, r"[^A-Za-z0-9._-]+", "-")
    trimmed = F.regexp_replace(dashed, r"^-+|-+$", "")
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(default))
