"""Video ids: trimming, validity and extraction from submitted links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A video id is 11 characters of this alphabet; case matters.
ID_CLASS = "A-Za-z0-9_-"
VALID_ID_REGEX = r"^[A-Za-z0-9_-]{11}$"
# An id candidate must end at the end of the text or at a non-id character.
_CANDIDATE = r"([A-Za-z0-9_-]{11})(?:[^A-Za-z0-9_-]|$)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included
    (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_valid_id(c: str | Column) -> Column:
    """True for exactly 11 id characters, False otherwise (null included)."""
    return F.coalesce(col_of(c).rlike(VALID_ID_REGEX), F.lit(False))


def _pick(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_video_id(c: str | Column) -> Column:
    """The 11-character id inside a link or a bare id, else null.

    Rules, first hit wins: query parameter ``v``; the segment after
    ``/shorts/``; after ``/embed/``; the first path segment on the short-link
    host ``vhub.example``; the whole value when it is itself an id. The text is
    first trimmed of white space and surrounding double quotes.
    """
    s = trim_ws(F.regexp_replace(trim_ws(c), r'^"+|"+$', ""))
    return F.coalesce(
        _pick(s, r"[?&]v=" + _CANDIDATE),
        _pick(s, r"/shorts/" + _CANDIDATE),
        _pick(s, r"/embed/" + _CANDIDATE),
        _pick(s, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:www\.)?vhub\.example/" + _CANDIDATE),
        _pick(s, r"^([A-Za-z0-9_-]{11})$"),
    )
