"""SQL expressions for parsing doubles and for averaging and rounding them without overflow."""

import sys

# A decimal number: ASCII digits with an optional sign, decimal point and exponent.
_UNSIGNED = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DECIMAL_NUMBER = rf"^[+-]?{_UNSIGNED}\z"
_NUMBER_OR_INFINITY = rf"^[+-]?(?:{_UNSIGNED}|(?i:inf|infinity))\z"

OUTPUT_DECIMALS = 6

# Values are scaled down by this factor before summing, so that sums of finite values cannot overflow.
# It is a power of two, so the scaling adds no rounding error to an average.
SUM_HEADROOM = 2**48

_MAX_DOUBLE = f"{sys.float_info.max}D"


def to_double(trimmed_text: str) -> str:
    """Parse a decimal number or infinity as a double, returning null for anything else.

    A plain cast would also accept ``NaN`` and Java literals such as ``4d`` and ``0x1p3``.
    """
    return f"IF({trimmed_text} RLIKE r'{_NUMBER_OR_INFINITY}', try_cast({trimmed_text} AS double), NULL)"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN. Spark treats NaN as greater than infinity."""
    return f"({value} >= -{_MAX_DOUBLE} AND {value} <= {_MAX_DOUBLE})"


def is_infinite(value: str) -> str:
    """Check whether a value is positive or negative infinity."""
    return f"(abs({value}) = double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def round_output(value: str) -> str:
    """Round half to even at ``OUTPUT_DECIMALS`` places. Values too large to scale are left unchanged."""
    scale = 10**OUTPUT_DECIMALS
    return f"IF(abs({value}) < {_MAX_DOUBLE} / {scale}, rint({value} * {scale}) / {scale}, {value})"


def safe_mean(value: str) -> str:
    """Return an overflow-safe mean aggregate that is exact when all values are equal."""
    average = f"avg({value} / {SUM_HEADROOM}) * {SUM_HEADROOM}"
    return f"least(greatest({average}, min({value})), max({value}))"


def pooled_mean(mean: str, count: str, min_value: str, max_value: str) -> str:
    """Combine per-group statistics into the ``safe_mean`` of all underlying values."""
    average = f"sum({mean} / {SUM_HEADROOM} * {count}) / sum({count}) * {SUM_HEADROOM}"
    return f"least(greatest({average}, min({min_value})), max({max_value}))"
