"""Text normalization of mode names and field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming text: the characters for
# which Python's str.isspace() is true (tab, newline, vertical tab, form feed,
# carriage return, the four information separators, space, next line,
# no-break space, ogham space mark, the en quad to hair space range, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col) -> Column:
    """Remove leading and trailing white space, tabs, newlines and no-break spaces.

    Spark's one-argument ``trim`` removes only the space character.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def normalize_mode(col) -> Column:
    """Lower-case a mode name and strip outer white space; inner text stays."""
    return F.lower(strip_whitespace(col))


def capitalize_first(col) -> Column:
    """Upper-case the first character and lower-case the rest ('light rail' -> 'Light rail')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def normalize_field_name(name: str) -> str:
    """Field-name rule of the feeds: trim, lower-case, spaces become underscores."""
    return name.strip(WHITESPACE).lower().replace(" ", "_")


def normalized_field_names(names) -> list[str]:
    """Normalize a list of field names; two names that collide are an error."""
    out = [normalize_field_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, norm in zip(names, out):
        if norm in seen:
            raise ValueError(f"field names {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    return out
