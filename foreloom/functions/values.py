"""Scalar SQL expressions.

The library represents expressions as SQL strings. A feature table has hundreds of them, and a string
reaches the JVM in one call, whereas a ``Column`` tree needs several calls per node.
"""

from collections.abc import Callable, Iterable, Mapping

# Added to denominators to avoid division by zero.
EPSILON = 1e-7


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Build a double literal; Spark SQL would parse a bare ``0.5`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(values: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(values)})"


def double_array(columns: Iterable[str]) -> str:
    """Build an array of doubles from the named columns, which can be of any numeric type."""
    return f"CAST({array(map(quoted, columns))} AS array<double>)"


def transform_array(values: str, transform: Callable[[str], str]) -> str:
    """Apply an expression builder to every element of an array.

    For dozens of values this is faster than one expression per value, where the generated method
    becomes too large for the JVM to compile.
    """
    return f"transform({values}, element -> {transform('element')})"


def is_finite(*values: str) -> str:
    """Check that no value is null, NaN or infinite. The result is never null."""
    condition = " AND ".join(f"abs({value}) < double('inf')" for value in values)
    return f"coalesce({condition}, false)"


def is_in(value: str, choices: Iterable[int]) -> str:
    """Check that a value is one of the given integers."""
    return f"{value} IN ({', '.join(map(str, choices))})"


def case_when(key: str, branches: Mapping[int, str]) -> str:
    """Build a CASE expression on an integer key; null if no branch matches."""
    return f"CASE {key} {' '.join(f'WHEN {value} THEN {sql}' for value, sql in branches.items())} END"


def finite(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Replace null, NaN and infinities with 0."""
    return f"IF(abs({value}) < double('inf'), {value}, 0)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, leaving infinities unchanged."""
    return f"IF(isnan({value}), NULL, {value})"


def clipped(value: str, low: str, high: str) -> str:
    """Clip a value to ``[low, high]``. Null and NaN return null; a null bound is ignored."""
    return f"IF({value} IS NULL OR isnan({value}), NULL, least(greatest({value}, {low}), {high}))"


def difference(left: str, right: str) -> str:
    """Subtract the second value from the first."""
    return f"({left} - {right})"


def product(left: str, right: str) -> str:
    """Multiply two values."""
    return f"({left} * {right})"


def midpoint(left: str, right: str) -> str:
    """Average two values."""
    return f"(({left} + {right}) / 2)"


def ratio(left: str, right: str) -> str:
    """Divide ``left`` by ``abs(right) + EPSILON``, preserving the sign of ``left``."""
    return f"({left} / (abs({right}) + {double(EPSILON)}))"


def cross_weighted_price(
    price: str, size: str, other_price: str, other_size: str
) -> str:
    """Average two prices, each weighted by the opposite side's size; null if the denominator is zero."""
    return (
        f"try_divide({price} * {other_size} + {other_price} * {size},"
        f" {size} + {other_size} + {double(EPSILON)})"
    )
