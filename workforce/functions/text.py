"""Loose comparison of free-typed names such as teams and departments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space under Unicode rules: spaces, tabs, line breaks,
# no-break spaces and the other Unicode space separators.
_SPACE_RUN = r"(?U)\s+"


def loose_key(col: str | Column) -> Column:
    """Collapse white-space runs to one space, trim and lower-case; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(c, _SPACE_RUN, " ")))
