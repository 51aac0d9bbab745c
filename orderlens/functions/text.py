"""Text helpers for customer attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.money import _col


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL.

    ``concat`` propagates NULL (unlike ``concat_ws``), which the NULL-name
    quality check relies on. Surrounding spaces are kept as delivered.
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalised_email(email: Column | str = "email") -> Column:
    """Email without surrounding white space, lower-cased (Unicode mapping)."""
    return F.lower(F.regexp_replace(_col(email), r"(?U)^\s+|\s+$", ""))
