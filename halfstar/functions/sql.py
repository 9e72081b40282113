"""Helpers for building SQL expression strings.

Wide expressions are written as SQL because every ``Column`` operator is a call into the JVM: a
tuning grid takes seconds to build from operators, but milliseconds as a string.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a number as a full-precision DOUBLE literal; a bare ``0.05`` would be a DECIMAL."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )
