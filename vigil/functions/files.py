"""Facts carried by the name of a delivered file."""

from pyspark.sql import Column, functions as F

from vigil.config import FEED_PREFIXES


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The last path component of a file path or name."""
    return F.regexp_extract(_col(path), r"([^/\\]*)$", 1)


def file_date_from_name(name: Column | str) -> Column:
    """The delivery date written ``DDMMYYYY`` just before the extension.

    Names in this form do not sort by date across months, so every ordering
    of files uses this date, never the name. NULL when the name has no date.
    """
    digits = F.regexp_extract(base_name(name), r"(\d{8})\.[^.]*$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "ddMMyyyy")


def feed_from_name(name: Column | str) -> Column:
    """The feed a file belongs to, from its name's prefix (NULL if unknown)."""
    prefix = F.regexp_extract(base_name(name), r"^(.*)_\d{8}\.[^.]*$", 1)
    expr = None
    for feed, pre in FEED_PREFIXES.items():
        cond = prefix == F.lit(pre)
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr
