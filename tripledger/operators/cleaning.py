"""Clean booking tables and conform them to the schema that all other operators expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.text import WHITESPACE, clean, clean_fast, quote_identifier
from tripledger.schemas import CELL_HEADERS, CELLS, RULE_CELLS, DETAIL_CELLS


def clean_cells(rows: DataFrame, cells: Sequence[str] = CELLS) -> DataFrame:
    """Replace nulls with '' and trim whitespace in the string columns among `cells`."""
    string_cells = [
        name for name, dtype in rows.dtypes if name in cells and dtype == "string"
    ]
    return rows.withColumns({cell: clean_fast(cell) for cell in string_cells})


def clean_rule_cells(rows: DataFrame) -> DataFrame:
    """Clean the cells used for filtering and routing."""
    return clean_cells(rows, RULE_CELLS)


def clean_detail_cells(rows: DataFrame) -> DataFrame:
    """Clean the detail cells of the few rows that remain after filtering.

    Uses the more compact `clean` expression: whole-stage codegen fuses it into one method with the
    filters, and the JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    return rows.withColumns({cell: clean(cell) for cell in DETAIL_CELLS})


def trim_headers(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names, keeping the leftmost column if names then collide."""
    first_index: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        first_index.setdefault(name.strip(WHITESPACE), position)
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return positional_df.select(
        *(F.col(f"_{i}").alias(name) for name, i in first_index.items())
    )


def find_missing_headers(df: DataFrame, cells: Sequence[str] = CELLS) -> list[str]:
    """Return the headers of `cells` missing from `df`, in order. Matching is case-sensitive."""
    return [
        CELL_HEADERS[cell] for cell in cells if CELL_HEADERS[cell] not in df.columns
    ]


def require_columns(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Return `df` unchanged, or raise ValueError if it lacks the header of any of `cells`."""
    if missing := find_missing_headers(df, cells):
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def conform_columns(df: DataFrame) -> DataFrame:
    """Map file headers to the 17 string cells, blank if missing, followed by any extra columns.

    Spark column names are case-insensitive but headers are not, so an extra column that would clash
    with a cell, such as `status` alongside or instead of `Status`, is renamed to `extra_status`.
    """
    header_to_cell = {header: cell for cell, header in CELL_HEADERS.items()}
    names = [
        header_to_cell.get(name, f"extra_{name}" if name.lower() in CELLS else name)
        for name in df.columns
    ]
    cells = [
        (F.col(cell).cast("string") if cell in names else F.lit("")).alias(cell)
        for cell in CELLS
    ]
    return df.toDF(*names).select(
        *cells, *(quote_identifier(name) for name in names if name not in CELLS)
    )
