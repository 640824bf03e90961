"""Text predicates and the staff-name normalisation used to match former staff."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII tab, newline, vertical tab, form feed, carriage return and
# space, then next line, no-break space, ogham space, the general-punctuation spaces,
# line and paragraph separators, narrow no-break, medium mathematical and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain string, for trimming without a regular expression.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_RUNS = f"{WHITESPACE_CLASS}+"
# Everything that is not a letter, a digit, an underscore or white space, in any script.
_NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_" + WHITESPACE_CLASS[1:-1] + "]"
_NONSTOP = f"(?i)non{WHITESPACE_CLASS}*stop"


def trim_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def normalize_name(c: Column) -> Column:
    """Normal form of a staff name, used only to match the former-staff list.

    In order: NULL becomes the empty text, white space is trimmed at both ends, the text is
    lower-cased, every character that is not a letter, digit, underscore or white space is
    deleted, and each run of white space becomes one space. Trimming comes first, so
    ``'Ana B .'`` keeps a trailing space: ``'ana b '``.
    """
    s = F.lower(trim_ws(F.coalesce(c, F.lit(""))))
    s = F.regexp_replace(s, _NOT_WORD_OR_SPACE, "")
    return F.regexp_replace(s, _RUNS, " ")


def contains_text(c: Column, text: str) -> Column:
    """True when ``c`` contains ``text`` ignoring case; NULL is false."""
    return F.coalesce(F.lower(c).contains(text.lower()), F.lit(False))


def matches_nonstop(c: Column) -> Column:
    """True when ``c`` holds 'non', any white space or none, then 'stop', ignoring case.

    'NONSTOP' and 'non  stop' match; 'Non-Stop' does not. NULL is false.
    """
    return F.coalesce(c.rlike(_NONSTOP), F.lit(False))


def glob_to_regex(pattern: str) -> str:
    """Anchored regular expression for a file-name glob where '*' is any run of characters."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"
