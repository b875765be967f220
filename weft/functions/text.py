"""String expressions: trimming, tokenizing, key/value splitting and initial-letter buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set a classic ``String.trim()`` removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Token delimiters: space, tab, line feed, carriage return and form feed. Other white space
# (vertical tab, U+3000, no-break space) stays inside tokens.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove every character up to U+0020 from both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for an empty line or one made only of characters up to U+0020."""
    return trim_control(c) == F.lit("")


def strip_final_cr(c: Column | str) -> Column:
    """Drop one carriage return at the end of a line, if there is one."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_key_value(c: Column | str) -> tuple[Column, Column, Column]:
    """Cut a line at its first tab: ``(key, value, has_tab)``.

    Later tabs stay in the value; a line without a tab is all key with an empty value.
    """
    c = _col(c)
    pos = F.instr(c, "\t")
    has_tab = pos > 0
    key = F.when(has_tab, c.substr(F.lit(1), pos - 1)).otherwise(c)
    value = F.when(has_tab, F.substr(c, pos + 1)).otherwise(F.lit(""))
    return key, value, has_tab


def tokens(c: Column | str) -> Column:
    """Array of the maximal runs of non-delimiter characters, in order; never an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def initial_bucket(c: Column | str) -> Column:
    """'a'..'z' when the first character, lower-cased, is an ASCII letter; otherwise 'other'.

    Empty text goes to 'other'.
    """
    first = F.substring(F.lower(F.substring(_col(c), 1, 1)), 1, 1)
    return F.when(first.between("a", "z") & (F.length(first) == 1), first).otherwise(F.lit("other"))


def first_word(c: Column | str) -> Column:
    """Text before the first U+0020 space; all of it when there is none, '' when it starts with one."""
    return F.substring_index(_col(c), " ", 1)
