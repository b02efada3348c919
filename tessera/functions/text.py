"""Column expressions for splitting lines into tokens and positional fields.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return and
# form feed.  Vertical tab, no-break space and ideographic space are token
# characters, so the pattern is deliberately not ``\s``.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"

# Field separators of the line formats.
SPACE = " "
TAB_OR_COMMA = "[\\t,]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters of ``line``.

    A NULL line gives NULL, an empty or all-separator line an empty array.
    """
    parts = F.split(_col(line), TOKEN_SEPARATORS, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def split_fields(line: Column | str, sep: str = SPACE, literal: bool = True) -> Column:
    """Split ``line`` at every separator and drop trailing empty fields.

    ``sep`` is a literal separator by default (one space); with
    ``literal=False`` it is a regular expression matching one separator.
    Leading and inner empty fields stay, so two separators in a row shift the
    later fields.  NULL gives NULL; a line of separators only gives an empty
    array.  An empty ``sep`` splits into single characters.
    """
    line = _col(line)
    if sep == "":
        return F.split(line, "", -1)
    pattern = re.escape(sep) if literal else sep
    chars = _separator_chars(sep, literal)
    if chars is not None:
        # Trailing separators are single characters: a plain trim drops them.
        stripped = F.rtrim(line, F.lit(chars))
    else:
        stripped = F.regexp_replace(line, f"(?:{pattern})+\\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, pattern, -1)
    )


def _separator_chars(sep: str, literal: bool) -> str | None:
    """The set of characters a one-character separator can be, if it is one."""
    if literal:
        return sep if len(sep) == 1 else None
    m = re.fullmatch(r"\[((?:\\[tn]|[^\]\\^])+)\]", sep)
    if not m:
        return None
    return m.group(1).replace("\\t", "\t").replace("\\n", "\n")


def has_min_fields(line: Column | str, min_fields: int, sep: str = SPACE, literal: bool = True) -> Column:
    """True when ``split_fields(line, sep)`` would hold at least ``min_fields`` fields.

    A line whose trailing separators are dropped has one field more than it
    has separators, so this tests for ``min_fields - 1`` separators without
    building the array; NULL counts as no fields.  Only one-character
    separators use the fast test; others fall back to splitting.
    """
    line = _col(line)
    chars = _separator_chars(sep, literal) if sep else None
    if chars is None or min_fields < 1:
        return field_count(split_fields(line, sep, literal)) >= min_fields
    stripped = F.rtrim(line, F.lit(chars))
    if min_fields == 1:
        return F.coalesce(stripped != F.lit(""), F.lit(False))
    cls = "".join("\\t" if c == "\t" else "\\n" if c == "\n" else re.escape(c) for c in chars)
    pattern = f"^(?:[^{cls}]*[{cls}]){{{min_fields - 1}}}"
    return F.coalesce(stripped.rlike(pattern), F.lit(False))


def field_count(parts: Column) -> Column:
    """Number of fields, counting a NULL line as zero fields."""
    return F.coalesce(F.size(parts), F.lit(0))


def field(parts: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or NULL when the line is shorter."""
    return F.get(parts, position - 1)


def parent_dir(path: Column | str) -> Column:
    """Name of the directory just above the file in ``path``; '' when none."""
    parts = F.split(_col(path), "/", -1)
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(F.lit(""))


def is_unsigned_digits(text: Column) -> Column:
    """True when ``text`` is one or more ASCII digits and nothing else."""
    return F.coalesce(text.rlike("^[0-9]+\\z"), F.lit(False))


def positive_bigint(text: Column) -> Column:
    """``text`` as a BIGINT when it is a digit string from 1 to 2^63-1, else NULL."""
    value = text.try_cast("bigint")
    return F.when(is_unsigned_digits(text) & (value > 0), value)


def page_address(url: Column | str) -> Column:
    """``url`` in the form that all spellings of one page's address share.

    Without ``http://`` or ``https://``, with the letters A-Z of the host in
    lower case and without one ``/`` at the very end; path and query stay.
    """
    bare = F.regexp_replace(_col(url), "^(?i:https?://)", "")
    host = F.regexp_extract(bare, "^[^/?#]*", 0)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(F.concat(lower, F.substr(bare, F.length(host) + 1)), "/\\z", "")
