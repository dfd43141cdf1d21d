"""Genre list functions.

A movie's genres are one pipe-separated text. Elements are kept verbatim:
case, spaces, repeats and the empty element after a trailing pipe all stay.
A missing or empty list stands for the single genre '(no genres listed)'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRES = "(no genres listed)"


def genre_list(genres: Column) -> Column:
    """Array of genre elements; a null or empty list gives ``[NO_GENRES]``."""
    missing = genres.isNull() | (genres == F.lit(""))
    return F.when(missing, F.array(F.lit(NO_GENRES))).otherwise(F.split(genres, r"\|", -1))


def genre_count(genres: Column) -> Column:
    """Number of genre elements (at least 1)."""
    return F.size(genre_list(genres))


def genre_set(genres: Column) -> Column:
    """Distinct trimmed, non-empty genre elements, for fitting per-genre effects.

    Unlike ``genre_list`` it drops the empty element of a trailing pipe and
    repeats, so a rating counts once per genre it really has; a movie left
    with no element gets ``[NO_GENRES]``.
    """
    cleaned = F.array_distinct(
        F.filter(F.transform(genre_list(genres), lambda g: F.trim(g)), lambda g: g != F.lit(""))
    )
    return F.when(F.size(cleaned) == 0, F.array(F.lit(NO_GENRES))).otherwise(cleaned)


# The same set as a DuckDB expression over a ``genres`` column.
GENRE_SET_SQL = (
    "CASE WHEN len(list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), '|'), "
    "lambda x: trim(x)), lambda x: x <> ''))) = 0 THEN ['(no genres listed)'] "
    "ELSE list_distinct(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '')) END"
)
