"""Normalisation of manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_number(text: Column | str) -> Column:
    """Extract the first sequence of ASCII digits as a string without leading zeros, or null if there is none."""
    return F.nullif(F.regexp_extract(text, "0*([0-9]+)", 1), F.lit(""))


def normalise_billing_format(text: Column | str) -> Column:
    """Trim surrounding spaces from a billing format and uppercase only its ASCII letters."""
    return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)


def normalise_name(text: Column | str) -> Column:
    """Lowercase a name and remove everything except Unicode letters and decimal digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")
