"""Parse and normalize strings from manual input and tracking logs."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim, when

# Stricter than Spark's cast, which also accepts tabs and line breaks.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def parse_integer(text: Column) -> Column:
    """Parse a base-10 64-bit integer with optional sign and surrounding spaces, returning null if invalid."""
    return when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def clean_cell_text(text: Column | str) -> Column:
    """Trim spaces from a spreadsheet cell, returning null if it is blank."""
    return nullif(trim(text), lit(""))


def name_key(name: Column | str) -> Column:
    """Trim and lowercase a manually entered name for use as a join key, returning null if it is blank."""
    return lower(clean_cell_text(name))
