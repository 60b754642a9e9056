"""Client attributes shown in the report."""

from pyspark.sql import Column, functions as F


def full_name(last: str = "last_name", first: str = "first_name",
              patronymic: str = "patronymic") -> Column:
    """``last first patronymic`` with single spaces, as the report shows it.

    A NULL patronymic leaves a trailing space; a NULL last or first name
    makes the whole name NULL. Spaces inside the parts are kept.
    """
    return F.concat(F.col(last), F.lit(" "), F.col(first), F.lit(" "),
                    F.coalesce(F.col(patronymic), F.lit("")))
