"""String expressions: ASCII-only case folding, literal search and previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The 26 ASCII capital letters and their lower-case forms.  Only these fold;
#: accented and other non-ASCII letters must match exactly.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

_FOLD_TABLE = str.maketrans(ASCII_UPPER, ASCII_LOWER)


def fold_ascii_text(text: str) -> str:
    """Python twin of :func:`fold_ascii`, for literals built on the Spark driver."""
    return text.translate(_FOLD_TABLE)


def fold_ascii(col: Column | str) -> Column:
    """Lower-case ASCII A-Z only, leaving every other character as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def contains_folded(col: Column | str, needle: str) -> Column:
    """Literal substring test with ASCII-only case folding on both sides.

    ``%``, ``_`` and backslash are ordinary characters; a null column gives
    null (which a filter treats as no match).
    """
    return F.contains(fold_ascii(col), F.lit(fold_ascii_text(needle)))


def preview(col: Column | str, n: int) -> Column:
    """First ``n`` characters (code points) of the text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)
