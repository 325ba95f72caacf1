"""CSV text as Spark expressions: records, cells and cell types.

The dialect of the daily exports: one header record, comma separated, ``"``
quotes doubled inside quoted cells, line breaks allowed inside quoted cells,
records ending in LF or CRLF. An empty cell is null; a quoted empty cell
(``""``) is the empty string.

Records and cells are cut with possessive regular expressions, which run in
the JVM without backtracking (a quoted cell of any length is one step per
embedded quote pair). Spark's CSV reader cannot be used directly here: it
drops the difference between a missing trailing cell and an empty one, and
it fixes the number of cells per record.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One record: runs of unquoted text and quoted sections (an unterminated
# quote runs to the end of the text), then LF or the end of the text.
RECORD_PATTERN = r'((?:[^"\n]*+"[^"]*+(?:"|\z))*+[^"\n]*+)(?:\n|\z)'
# One cell, at the start or right after a comma: a quoted cell ending at a
# comma or the record end, else everything up to the next comma.
CELL_PATTERN = r'(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# The format a header line must have: two or more plain names.
HEADER_PATTERN = r"^([A-Za-z0-9_]+,)+[A-Za-z0-9_]+$"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def records(text: Column) -> Column:
    """All records of a file's text, header first, without their line ends.

    The pattern always matches once more, emptily, at the end of the text;
    that last element is dropped (an empty text keeps one empty header).
    """
    found = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    kept = F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(1)))
    return F.transform(kept, lambda r: F.regexp_replace(r, r"\r\z", ""))


def cells(record: Column) -> Column:
    """The cells of one record: null if empty, quotes undone, '' for ``""``."""
    raw = F.regexp_extract_all(record, F.lit(CELL_PATTERN), 1)
    return F.transform(raw, _unquote)


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(cell == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(cell)


def first_line(text: Column) -> Column:
    """Text up to the first line break (LF, CR or CRLF); '' for an empty text."""
    return F.regexp_extract(text, r"^([^\r\n]*)", 1)


def header_ok(header: Column) -> Column:
    return header.rlike(HEADER_PATTERN)


def fits_integer(cell: Column) -> Column:
    """Null, or a base-10 integer within 64 bits (no spaces)."""
    return cell.isNull() | (cell.rlike(INTEGER_PATTERN) & cell.try_cast("bigint").isNotNull())


def fits_number(cell: Column) -> Column:
    """Null, or a decimal number: sign, digits, optional fraction and exponent."""
    return cell.isNull() | cell.rlike(NUMBER_PATTERN)


def fits_type(cell: Column, contract_type: str) -> Column:
    if contract_type == "INTEGER":
        return fits_integer(cell)
    if contract_type == "FLOAT":
        return fits_number(cell)
    return F.lit(True)


def typed_cell(cell: Column, contract_type: str) -> Column:
    if contract_type == "INTEGER":
        return cell.try_cast("bigint")
    if contract_type == "FLOAT":
        return cell.try_cast("double")
    return cell


def inferred_type(all_int: Column, all_number: Column, any_value: Column) -> Column:
    """INTEGER, FLOAT or STRING from what every non-null cell fits."""
    return (F.when(~any_value, F.lit("STRING")).when(all_int, F.lit("INTEGER"))
            .when(all_number, F.lit("FLOAT")).otherwise(F.lit("STRING")))
