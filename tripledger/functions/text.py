"""String expressions for cleaning and comparing cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points treated as whitespace. By default, Spark's `trim` removes only the ASCII space.
WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000D + 1),
    *range(0x001C, 0x0020 + 1),
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200A + 1),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))

# Strings that represent null in a workbook or CSV file. They are matched before trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, preserving nulls."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean(text: Column | str) -> Column:
    """Replace null with '' and trim leading and trailing whitespace."""
    return strip(F.coalesce(text, F.lit("")))


def clean_fast(col_name: str) -> Column:
    """Clean a named column like `clean`, about three times faster but with three times the code.

    Trimming by a set of characters decodes the whole value. Nearly all cells start and end with a
    visible ASCII character, so checking the first and last byte usually avoids the trim.
    """
    text = f"coalesce({quote_identifier(col_name)}, '')"
    last_byte = f"substring(cast({text} AS binary), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return F.expr(f"if({is_trimmed}, {text}, btrim({text}, '{WHITESPACE}'))")


def quote_identifier(col_name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + col_name.replace("`", "``") + "`"


def is_null_token(col_name: str) -> Column:
    """Return whether the named column's value is one of `NULL_TOKENS`."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return F.expr(f"{quote_identifier(col_name)} IN ({tokens})")


def fold(text: Column | str) -> Column:
    """Normalise text for matching spellings: keep only ASCII letters and digits, in lower case."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))
