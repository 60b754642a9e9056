"""Column expressions shared by the loads and rules (all JVM-side)."""

from vigil.functions.amounts import parse_amount, AMOUNT_PATTERN
from vigil.functions.files import file_date_from_name, feed_from_name, base_name
from vigil.functions.people import full_name
from vigil.functions.times import epoch_micros, day_of, within_minutes

__all__ = [
    "parse_amount", "AMOUNT_PATTERN", "file_date_from_name", "feed_from_name", "base_name",
    "full_name", "epoch_micros", "day_of", "within_minutes",
]
