"""Text helpers that treat every Unicode white space alike.

Spark's own ``trim`` drops plain spaces only, so a no-break space pasted with
an address or a category would make two values of one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col) -> Column:
    """The text without white space at either end."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")


def spelling_key(col) -> Column:
    """Equal for values that differ only in case, white space and underscores."""
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)[\s_]+", " ")))
