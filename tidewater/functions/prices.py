"""Price text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from price text before it is read as a number:
# comma, half- and full-width yen signs, the yen character, and any white space.
PRICE_NOISE_PATTERN = r"[,¥￥円\p{IsWhite_Space}]"

# Digits with at most one decimal point and a sign; not NaN, Infinity or a type suffix.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def clean_price(text: Column | str) -> Column:
    """``12,800円`` -> 12800.0; text with nothing numeric left -> null, never an error."""
    col = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(col, PRICE_NOISE_PATTERN, "")
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))

