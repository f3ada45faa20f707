"""Tokenisers and line splitters as Spark column expressions (JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace tokens: maximal runs of characters other than space, tab, LF, CR and
# form feed. Vertical tab is deliberately not a separator.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# Index terms: maximal runs of ASCII letters, digits and underscore, taken from
# lower-cased text; every other character (accented letters included) separates.
INDEX_TERM = r"[a-z0-9_]+"

# Default stop words of the term index, in the order the index documents them.
STOP_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it",
              "as", "with", "was", "on", "be", "by", "at", "this", "from", "or"]


def whitespace_tokens(text: Column | str) -> Column:
    """Array of whitespace tokens, kept exactly as written; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN), 0)


def index_terms(text: Column | str, pattern: str = INDEX_TERM) -> Column:
    """Array of index terms of the lower-cased text, in order of appearance."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def lines_lf(text: Column | str) -> Column:
    """Lines split at LF with a CR right before the LF removed.

    A final line end adds no empty line and an empty text has no lines.
    """
    parts = F.split(_col(text), r"\r?\n", -1)
    return drop_last_if_empty(parts)


def drop_last_if_empty(parts: Column) -> Column:
    """Remove the last array element when it is the empty string."""
    return F.when(F.element_at(parts, -1) == F.lit(""),
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def fields_of_lines(text: Column | str, sep: str = ",") -> Column:
    """All delimited fields of all lines (LF, CRLF or lone CR end a line).

    Fields are not trimmed or unquoted; an empty line gives one empty field; a
    final line end adds no line; an empty text gives no fields.
    """
    c = _col(text)
    body = F.regexp_replace(c, r"(\r\n|\r|\n)\z", "")
    pattern = r"\r\n|\r|\n|" + _regex_escape(sep)
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, pattern, -1))


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
