"""Key values written as text for integrity reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def key_text(*parts) -> Column:
    """Parts as text, integers in decimal, joined by '|', NULL parts empty."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
