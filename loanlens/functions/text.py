"""Text normalization for categories and statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code-point order:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

#: The same as a SQL literal.
WHITESPACE_SQL = "'" + "".join(f"\\u{ord(character):04x}" for character in WHITESPACE) + "'"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_text(col: Column) -> Column:
    """Trim Unicode whitespace, then lower-case. NULL stays NULL."""
    return F.lower(strip_whitespace(col))


def status_label(col: Column) -> Column:
    """Report form of a status: trimmed of Unicode whitespace and upper-cased."""
    return F.upper(strip_whitespace(col))
