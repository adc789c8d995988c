"""Column helpers for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"


def trim_line(line: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    # ``btrim`` scans the whole string, so skip it in the common case of an unpadded JSON object.
    is_trimmed = line.startswith("{") & line.endswith("}")
    return F.when(is_trimmed, line).otherwise(F.btrim(line, F.lit(ASCII_WHITE_SPACE)))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))
