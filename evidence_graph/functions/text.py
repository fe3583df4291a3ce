"""Text normalisation shared by every feed: missing values, stripping and lowercasing.

Feed cells are compared the way the cleaning rules define them:

* a cell is *missing* when it is null, empty, or exactly one of the NA tokens below;
* ``strip`` removes leading and trailing Unicode whitespace (the full set of characters
  Python's ``str.isspace`` accepts, not just ASCII space, which is all Spark's ``trim`` removes);
* ``lower`` is Spark's Unicode lowercase.

All helpers return Column expressions so that they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens a feed writes for "no value" (the pandas CSV reader's default NA strings besides the
# empty string). Matching is exact: case and padding count, so 'na', 'Na' and ' ' are values.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Unicode whitespace removed by strip: tab, line feed, vertical tab, form feed, carriage
# return, the four information separators U+001C-U+001F, space, next line U+0085,
# no-break space U+00A0, ogham space U+1680, U+2000-U+200A, line and paragraph separators
# U+2028 U+2029, narrow no-break space U+202F, medium mathematical space U+205F and
# ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WHITESPACE_REGEX_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the cell is null, empty or an NA token (exact match)."""
    c = col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(*NA_TOKENS)


def present(c: str | Column) -> Column:
    """The cell itself, or null when it is missing."""
    c = col(c)
    return F.when(~is_missing(c), c)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def lower(c: str | Column) -> Column:
    """Unicode lowercase."""
    return F.lower(col(c))


def norm(c: str | Column) -> Column:
    """Stripped and lowercased: the comparison form of a name."""
    return lower(strip(c))


def pieces(text: Column, length: int) -> Column:
    """Distinct substrings of ``length`` characters (none in a shorter text)."""
    n = F.length(text)
    return F.array_distinct(F.when(
        n >= length,
        F.transform(F.sequence(F.lit(1), n - length + 1), lambda i: F.substring(text, i, length)),
    ).otherwise(F.array().cast("array<string>")))


def squash_spaces(c: str | Column) -> Column:
    """Strip, then replace every inner run of Unicode whitespace by one space."""
    return F.regexp_replace(strip(c), WHITESPACE_REGEX_CLASS + "+", " ")


def release_of(file_name: str | Column) -> Column:
    """The release label of a landed feed file: the text after 'release=' up to the next '/'."""
    return F.regexp_extract(col(file_name), r"release=([^/]*)", 1)


def staged(df, keep: list[str], derived: dict[str, Column]):
    """Select ``keep`` plus ``derived`` columns computed once per row.

    The derived values are produced by a one-row generator. Filters applied later on those
    columns then stay above it instead of being rewritten into copies of the defining
    expressions, which keeps each value evaluated once and the generated code small.
    """
    packed = F.struct(*[c.alias(n) for n, c in derived.items()])
    return df.select(*keep, F.inline(F.array(packed)))
