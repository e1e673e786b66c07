"""String cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def fold(text: Column | str) -> Column:
    """Normalize text for comparison: lowercase it and trim trailing spaces, preserving accents."""
    return F.lower(F.rtrim(text))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (`trim` only removes spaces)."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the trimmed names with a space, which is kept even if a name is empty."""
    return F.concat(F.trim(first_name), F.lit(" "), F.trim(last_name))


def comparable_email(email: Column) -> Column:
    """Normalize an email address for identity matching. Placeholders without `@` become null."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def comparable_phone(phone: Column) -> Column:
    """Return a phone number's digits, or null if there are too few for identity matching."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
