"""Column functions that split a catalogue title into name and release year.

Titles look like ``Name (year)``. A title is first stripped of outer white
space (Unicode white space included, such as tab and no-break space). If the
whole of what remains is some text, one space, and a bracket holding only
digits, spaces and hyphens at the very end, the text before that last bracket
is the name and the bracket's inside is the year text. The release year is
the integer before the first hyphen of the year text, so ranges such as
``2005-2007`` and open ranges such as ``2007-`` give their first year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, spelled out so the class means the same in
# every regex engine: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through
# hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\x{9}\x{A}\x{B}\x{C}\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

OUTER_SPACE_PATTERN = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"

# Name (line breaks included), one space, and a final bracket of digits, spaces and hyphens.
TITLE_YEAR_PATTERN = r"(?s)^(.*) \(([0-9 \-]*)\)$"


def strip_unicode_space(title: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(title, OUTER_SPACE_PATTERN, "")


def clean_title(title: Column) -> Column:
    """The name without its trailing ``(year)`` bracket, or the stripped title."""
    t = strip_unicode_space(title)
    return F.when(t.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(t, TITLE_YEAR_PATTERN, 1)).otherwise(t)


def year_text(title: Column) -> Column:
    """The inside of the final year bracket, or null when there is none."""
    t = strip_unicode_space(title)
    return F.when(t.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(t, TITLE_YEAR_PATTERN, 2))


def release_year(title: Column) -> Column:
    """Integer before the first hyphen of the year text; null if not digits."""
    first = F.substring_index(year_text(title), "-", 1)
    return F.when(first.rlike("^[0-9]+$"), first.try_cast("int"))


def release_year_sql(title: str) -> str:
    """DuckDB expression of ``release_year`` for the SQL column ``title``."""
    t = f"regexp_replace({title}, '{OUTER_SPACE_PATTERN}', '', 'g')"
    inside = f"regexp_extract({t}, '{TITLE_YEAR_PATTERN}', 2)"
    first = f"split_part({inside}, '-', 1)"
    return (
        f"CASE WHEN regexp_matches({t}, '{TITLE_YEAR_PATTERN}') "
        f"AND regexp_matches({first}, '^[0-9]+$') THEN TRY_CAST({first} AS INTEGER) END"
    )


def clean_title_sql(title: str) -> str:
    """DuckDB expression of ``clean_title`` for the SQL column ``title``."""
    t = f"regexp_replace({title}, '{OUTER_SPACE_PATTERN}', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '{TITLE_YEAR_PATTERN}') "
        f"THEN regexp_extract({t}, '{TITLE_YEAR_PATTERN}', 1) ELSE {t} END"
    )


def comparable_title(name: Column) -> Column:
    """A name for comparison: lower case, single spaces, and a final ``, the`` moved to the front."""
    plain = F.lower(F.regexp_replace(strip_unicode_space(name), f"{UNICODE_SPACE_CLASS}+", " "))
    return F.regexp_replace(plain, "^(.*), the$", "the $1")
