"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# the en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text and case are kept.

    ``btrim`` with an explicit character set is used instead of ``trim`` (which
    only removes ASCII spaces) or a regular expression (slower, and engine
    dependent in what ``\\s`` matches).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_SPACE))


def squeeze_spaces(col: Column | str) -> Column:
    """Strip surrounding white space and collapse inner runs of spaces to one."""
    return F.regexp_replace(strip_space(col), "  +", " ")
