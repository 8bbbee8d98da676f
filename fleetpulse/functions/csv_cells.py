"""Strict parsing of individual CSV lines.

``from_csv`` tolerates malformed quoting and requires a schema up front. Auditing needs to detect
malformed lines, and column order may differ between files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches a quoted cell (inner quotes doubled) or an unquoted cell. Possessive quantifiers keep
# matching linear and prevent stack overflows on long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_cells(line: str) -> Column:
    """Split a CSV line into unquoted cells, or return null if the quoting is malformed."""
    text = col(line)
    raw_cells = regexp_extract_all(concat(text, lit(",")), lit(f"({_CELL_PATTERN}),"))
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"),
        transform(raw_cells, _unquote),
    )


def get_cell(cells: str, position: str | int) -> Column:
    """Return the cell at a 1-based position, or null if it is empty or missing."""
    return expr(f"nullif(try_element_at({cells}, {position}), '')")


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
