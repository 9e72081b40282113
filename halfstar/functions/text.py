"""Titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from halfstar.functions.sql import quoted

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The end of a title with a release year: a space, then one integer in brackets.
YEAR_SUFFIX_PATTERN = r" \( *+(-?[0-9]++) *+\)\z"

# What the catalogue lists in place of genres when a movie has none.
NO_GENRES = "(no genres listed)"


def trimmed(column: str) -> Column:
    """Text without Unicode white space at either end; ``trim`` only removes plain spaces."""
    return expr(_trim(column))


def release_year(title: str = "title") -> Column:
    """The year in the brackets that end a title; null for ranges, empty brackets or none."""
    return expr(
        f"try_cast(regexp_extract({_trim(title)}, r'{YEAR_SUFFIX_PATTERN}') AS INT)"
    )


def genre_tokens(genres: str = "genres") -> Column:
    """The distinct non-empty names in a ``|``-separated list, exactly as they are written."""
    return expr(rf"array_distinct(array_remove(split({quoted(genres)}, r'\|'), ''))")


def _trim(column: str) -> str:
    # Most titles visibly need no trimming, and that is much cheaper to see than to do.
    text = quoted(column)
    plain = f"{text} BETWEEN '!' AND '~' AND endswith({text}, ')')"
    return f"IF({plain}, {text}, btrim({text}, '{WHITE_SPACE}'))"
