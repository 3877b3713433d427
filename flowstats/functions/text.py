"""Text rules: JVM-style splitting, control-character trimming, UTF-8 decoding, masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def strip_control(c) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (spaces, tabs, CR, LF, ...).

    Spark's ``trim`` removes spaces only, so a regular expression is used.
    """
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_keep_inner(c, sep: str) -> Column:
    """Split on a literal separator, keeping leading and inner empty tokens and
    dropping trailing ones.

    ``''`` gives ``['']``, a string made only of separators gives ``[]``, and
    ``'a  b'`` split on a space gives ``['a', '', 'b']``. Null stays null.
    """
    col = _col(c)
    quoted = "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(col, f"(?:{quoted})+\\z", "")
    return (F.when((stripped == "") & (col != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def split_fields(c, sep: str) -> Column:
    """Split on a literal separator after dropping trailing separators.

    Like ``split_keep_inner`` except that a string made only of separators gives
    ``['']``; use it where an empty first field and no field mean the same. It
    reads its input once, which keeps chained parsers small.
    """
    quoted = "\\Q" + sep + "\\E"
    return F.split(F.regexp_replace(_col(c), f"(?:{quoted})+\\z", ""), quoted, -1)


def characters(c) -> Column:
    """The Unicode code points of a string, one array element each."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)


def decode_utf8(c) -> Column:
    """Decode bytes as UTF-8, turning invalid sequences into U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def mask_tail(c, keep: int = 4) -> Column:
    """Replace a value longer than ``keep`` code points by '...' and its last ``keep``
    characters; shorter values stay readable. Null stays null."""
    text = _col(c).cast("string")
    return (F.when(F.char_length(text) > keep, F.concat(F.lit("..."), F.right(text, F.lit(keep))))
            .otherwise(text))
