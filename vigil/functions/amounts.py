"""Money amounts delivered as text."""

from pyspark.sql import Column, functions as F

# What an amount must look like once the decimal comma became a point and
# surrounding white space is gone: optional sign, digits, optional fraction.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_amount(amount: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse a text amount such as ``1637,86`` into a decimal.

    A decimal comma is read as a point and white space at both ends is
    ignored. Anything else (``1 000,50``, ``н/д``, an overflow) gives NULL, so
    one bad value never aborts a job. Extra decimals round half up.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    text = F.regexp_replace(F.replace(col, F.lit(","), F.lit(".")), r"^\s+|\s+$", "")
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(f"decimal({precision},{scale})"))
