"""Constants and column expressions for the rating scale."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit

from halfstar.functions.sql import double_literal, quoted

# Ratings range from 0.5 to 5 stars in half-star increments.
LOWEST, HIGHEST, STEP = 0.5, 5.0, 0.5


def off_scale(rating: str = "rating") -> Column:
    """Return whether a rating is out of range or not a multiple of ``STEP``; null if it is null."""
    quoted_col = quoted(rating)
    return expr(
        f"{quoted_col} NOT BETWEEN {LOWEST} AND {HIGHEST} OR {quoted_col} % {double_literal(STEP)} != 0"
    )


def clamp_rating(prediction: Column) -> Column:
    """Clamp a prediction to the range of the rating scale."""
    return least(greatest(prediction, lit(LOWEST)), lit(HIGHEST))
