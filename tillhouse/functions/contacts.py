"""Normalize email addresses and phone numbers into match keys that ignore formatting differences."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_replace, translate, trim, when

from tillhouse.functions import ColumnOrName

MIN_PHONE_DIGITS = 7


def email_key(email: ColumnOrName = "email") -> Column:
    """Trim the address and lowercase its ASCII letters; return null if it has no ``@``."""
    key = translate(trim(email), ascii_uppercase, ascii_lowercase)
    return when(key.contains("@"), key)


def phone_key(phone: ColumnOrName = "phone") -> Column:
    """Strip non-digit characters; return null if too few digits remain to identify a person."""
    key = regexp_replace(phone, "[^0-9]", "")
    return when(length(key) >= MIN_PHONE_DIGITS, key)
