"""Parse numbers from raw text. Malformed values become null and never fail the job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from halfstar.functions.sql import quoted

# ASCII digits with an optional sign, fraction and exponent, optionally padded with spaces and tabs.
# Spark's casts alone are more permissive ('NaN', '1d', '0x1p3', control characters as padding).
NUMERIC_PATTERN = (
    r"^[ \t]*+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?[ \t]*+\z"
)


def read_double(column: str) -> Column:
    """Parse a decimal string as a double; return null if it is malformed or overflows."""
    quoted_col = quoted(column)
    cast_expr = f"try_cast({quoted_col} AS DOUBLE)"
    return expr(
        f"IF({quoted_col} RLIKE r'{NUMERIC_PATTERN}' AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    )


def read_long(column: str) -> Column:
    """Parse a decimal string as a long, truncating toward zero; null if malformed or out of range.

    Fractions and exponents are resolved directly on the digit string. Casting through a double
    would lose precision for ids above 2**53, and a decimal would round ``0.99...9`` up.
    """
    quoted_col = quoted(column)
    sign = rf"IF(startswith(btrim({quoted_col}, ' \t'), '-'), '-0', '0')"
    digits = f"regexp_replace({quoted_col}, '^[^1-9eE]+|[eE].*|[^0-9]', '')"
    scale = rf"length(regexp_extract({quoted_col}, r'\.([0-9]*)'))"
    exponent = (
        f"coalesce(try_cast(regexp_extract({quoted_col}, '[eE](.*)') AS DOUBLE), 0)"
    )
    # Twenty digits always overflow a long, so larger exponents do not need to be expanded.
    num_integer_digits = (
        f"int(greatest(0, least(20, length({digits}) - {scale} + {exponent})))"
    )
    return expr(rf"""try_cast(CASE
                WHEN {quoted_col} RLIKE r'^[0-9]++\z' THEN {quoted_col}
                WHEN {quoted_col} RLIKE r'{NUMERIC_PATTERN}' THEN {sign} || rpad({digits}, {num_integer_digits}, '0')
            END AS BIGINT)""")
