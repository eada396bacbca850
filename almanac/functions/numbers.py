"""Numbers as the providers write them and as the store keeps them.

Providers send values as text. Anything that is not an optionally signed
decimal (with optional exponent) or an infinity counts as missing: ``.``,
empty text, ``NaN``. The store keeps DECIMAL(15,4): values are rounded half
away from zero to four places, starting from the shortest decimal text of the
double, and anything of absolute value 1e11 or more after rounding (or
infinite) cannot be stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_DECIMAL = T.DecimalType(15, 4)
OVERFLOW_LIMIT = 10**11

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITY_TEXT = r"^(?i)[+-]?(inf|infinity)\z"


def parse_number(text: Column) -> Column:
    """Lenient numeric parse of provider text into a double (null when not a number)."""
    return (
        F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
        .when(text.rlike(_INFINITY_TEXT) & text.startswith("-"), F.lit(float("-inf")))
        .when(text.rlike(_INFINITY_TEXT), F.lit(float("inf")))
    )


def is_infinite(value: Column) -> Column:
    return value.isin(float("inf"), float("-inf"))


def _rounded_wide(value: Column) -> Column:
    # Casting a double to a decimal rounds half up from its shortest decimal text.
    return value.try_cast(T.DecimalType(38, 4))


# Below this magnitude no double can round to 1e11 at four places, so the
# exact decimal check is only needed above it.
_NEAR_LIMIT = 99_999_999_999.0


def is_overflow(value: Column) -> Column:
    """True for doubles the store cannot hold: infinite, or rounded |v| >= 1e11.

    Null and NaN are not overflow (they are missing values)."""
    wide = _rounded_wide(value)
    exact = wide.isNull() | (F.abs(wide) >= F.lit(OVERFLOW_LIMIT))
    return (
        F.when(value.isNull() | F.isnan(value), F.lit(False))
        .when(is_infinite(value), F.lit(True))
        .when(F.abs(value) >= F.lit(_NEAR_LIMIT), exact)
        .otherwise(F.lit(False))
    )


def quantize(value: Column) -> Column:
    """Round a double to the stored DECIMAL(15,4); null when missing or overflowing."""
    return F.when(~is_overflow(value) & ~is_missing(value), _rounded_wide(value).cast(STORE_DECIMAL))


def is_missing(value: Column) -> Column:
    """Null or NaN."""
    return value.isNull() | F.isnan(value)
