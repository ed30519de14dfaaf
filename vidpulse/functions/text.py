"""Text normalisation and category cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions.ids import col_of, trim_ws

# Category text that means "no value" after trimming.
NULL_CATEGORY_TOKENS = ("", "nan", "None")


def unescape_html(c: str | Column) -> Column:
    """Decode HTML entities (``&amp;`` to ``&``, numeric entities too) on the JVM."""
    x = col_of(c)
    # reflect renders a null result as the text "null", so nulls bypass it
    return F.when(x.isNotNull(), F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"), x))


def clean_category(c: str | Column) -> Column:
    """Trim white space, decode HTML entities, and map '', 'nan', 'None' to null."""
    v = trim_ws(unescape_html(trim_ws(c)))
    return F.when(~v.isin(*NULL_CATEGORY_TOKENS), v)


def flat_text(c: str | Column) -> Column:
    """Line breaks (CRLF, LF or CR) become one space; then trim white space."""
    return trim_ws(F.regexp_replace(col_of(c), r"\r\n|\n|\r", " "))


def social_text(c: str | Column) -> Column:
    """Split on white space; ``@name`` becomes ``@user``, ``http...`` becomes
    ``http``; rejoin with single spaces. Null or blank text gives ''."""
    pieces = F.filter(F.split(F.coalesce(col_of(c), F.lit("")), r"\s+"), lambda p: p != "")
    masked = F.transform(
        pieces,
        lambda p: F.when(p.startswith("@") & (F.length(p) > 1), F.lit("@user"))
        .when(p.startswith("http"), F.lit("http"))
        .otherwise(p),
    )
    return F.array_join(masked, " ")


def code_points(c: str | Column) -> Column:
    """Number of Unicode code points; null counts as 0."""
    return F.length(F.coalesce(col_of(c), F.lit(""))).cast("int")


def spoken_words(c: str | Column) -> Column:
    """The runs of letters in lower case, without mentions and links; none for null."""
    spoken = F.regexp_replace(col_of(c), r"(?i)(?<![^ \t\n\r])(@|http)[^ \t\n\r]*", "")
    return F.coalesce(F.transform(F.regexp_extract_all(spoken, F.lit(r"\p{L}+"), F.lit(0)), F.lower), F.array().cast("array<string>"))
