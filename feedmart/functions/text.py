"""Text clean-up expressions: trimming, blanks, e-mail addresses, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of a value: the Unicode White_Space
# characters, i.e. tab, newline, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, the spaces U+2000 to
# U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.  Feeds pad values with no-break
# spaces as well as blanks, which ASCII-only trimming would keep.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def sql_whitespace() -> str:
    """:data:`WHITESPACE` as a SQL string literal (for expected-result statements)."""
    return "'" + WHITESPACE + "'"


def trimmed(col: Column | str) -> Column:
    """Value without leading and trailing white space."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean_text(col: Column | str) -> Column:
    """Trimmed value, or null when nothing is left after trimming."""
    return F.nullif(trimmed(col), F.lit(""))


def normalized_email(col: Column | str) -> Column:
    """Address compared ignoring case and surrounding blanks; null when blank."""
    return F.lower(clean_text(col))


def full_name(name: Column | str) -> Column:
    """Display name: every '#' separator becomes a space, then trimmed; null if blank."""
    c = F.col(name) if isinstance(name, str) else name
    return clean_text(F.translate(c, "#", " "))


def email_domain(address: Column) -> Column:
    """Text after the last '@' of an address, null when there is no '@'."""
    return F.when(F.instr(address, "@") > 0, F.substring_index(address, "@", -1))


def json_column_name(key: Column) -> Column:
    """Column a JSON key fills: the key lower-cased with underscores deleted."""
    return F.lower(F.translate(key, "_", ""))


def normalized_name(name: str) -> str:
    """Python twin of :func:`json_column_name` for known column names."""
    return name.lower().replace("_", "")
