"""Text normal forms and integer parsing of text cells."""

from pyspark.sql import Column, functions as F

from kedai.functions.dates import strip_space

INTEGER_TEXT = r"^-?[0-9]+$"


def normal_name(c: Column) -> Column:
    """Trim white space, collapse inner runs to one space and lower-case."""
    return F.lower(F.regexp_replace(strip_space(c), r"\s+", " "))


def parse_integer(c: Column) -> Column:
    """Trimmed text of an optional minus sign and digits -> bigint, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_decimal(c: Column, type_name: str = "decimal(5,3)") -> Column:
    """Trimmed numeric text -> decimal, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.try_cast(type_name))
