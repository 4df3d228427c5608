"""Text expressions shared by the document operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(col: str | Column = "text") -> Column:
    """The text with NULL as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is.

    ``lower`` gives the same for pure ASCII and is faster there.
    """
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(letters)
