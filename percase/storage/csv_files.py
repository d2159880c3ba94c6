"""CSV files for exchanging data between jobs, with lossless write/read round trips."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from percase.functions.csv_text import split_cells, strip_carriage_return
from percase.functions.dates import parse_date
from percase.functions.numbers import parse_decimal
from percase.functions.text import named
from percase.operators.sizing import file_count
from percase.sources.large_files import POSITION_COLUMNS, delimited_syntax, read_records
from percase.storage.folders import Location, replace_output

# Spark cannot split multiline CSV files, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000
SEPARATORS = "\t,;|"

# Standard quoting, with whitespace preserved. Null is an empty cell and an empty string is "".
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which the writer then drops from strings with quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null by default, so set nullValue to a sentinel that no cell contains.
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": True,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, target: Location, order_by: Sequence[str] = ()) -> None:
    """Overwrite ``target`` with CSV, sorted by ``order_by`` across files in file name order."""
    sorted_df = df.orderBy(*order_by) if order_by else df
    writer = sorted_df.write.format("csv").options(
        maxRecordsPerFile=ROWS_PER_FILE, **WRITE_OPTIONS
    )
    replace_output(writer, target)


def read_csv(source: Location, schema: str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`.

    Fails on a missing file, a header that does not match the schema, or a malformed record.
    """
    df = source.spark.read.schema(schema).options(**READ_OPTIONS).csv(source.path)
    # Even an empty table has a header-only file, but a failed write leaves no files.
    if file_count(df) == 0:
        raise FileNotFoundError(f"{source.path} holds no CSV file")
    return df


def read_edited_csv(
    source: Location,
    schema: str,
    encoding: str = "UTF-8",
    *,
    position: str | None = None,
) -> DataFrame:
    """Read a possibly hand-edited table delimited by tabs, commas, semicolons or pipes.

    The delimiter and columns are detected from the header. Columns declared in ``schema`` are cast
    to their types, with null for unparseable cells; other columns remain strings. ``position``
    names an optional extra column that sorts rows by file path, then by position within the file.
    """
    delimiter, header = _read_header(source, encoding)
    raw_df = source.spark.read.csv(
        source.path,
        schema=StructType([StructField(name, StringType()) for name in header]),
        sep=delimiter,
        encoding=encoding,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
    )
    # A multiline file is never split, so a single task numbers its rows in order.
    sort_key = F.struct("_metadata.file_path", F.monotonically_increasing_id())
    return raw_df.select(
        _cast_columns(header, map(named, header), schema, sort_key, position)
    )


def read_large_csv(
    source: Location,
    schema: str | None = None,
    encoding: str = "UTF-8",
    *,
    position: str | None = None,
) -> DataFrame:
    """Like :func:`read_edited_csv`, but read each file in parallel, even with multiline cells.

    This costs a shuffle and a materialized copy, so use it only for files too large for one task.
    """
    delimiter, header = _read_header(source, encoding)
    records = read_records(source, delimited_syntax(delimiter), encoding)
    lines = records.withColumn("text", strip_carriage_return(F.col("text"))).filter(
        F.col("text") != ""
    )
    # A generator blocks predicate pushdown, so each record is split only once.
    parsed_df = lines.withColumn(
        "cells", F.explode(F.array(split_cells(F.col("text"), delimiter)))
    )
    header_error = F.raise_error(F.format_string("%s has another header", "file"))
    is_data_row = F.when(~F.col("is_first"), True).when(
        F.col("cells") != F.lit(header), header_error
    )
    cells = [F.nullif(F.get("cells", index), F.lit("")) for index in range(len(header))]
    columns = _cast_columns(
        header, cells, schema, F.struct(*POSITION_COLUMNS), position
    )
    return parsed_df.filter(is_data_row).select(columns)


def _read_header(source: Location, encoding: str) -> tuple[str, list[str]]:
    """Return the delimiter that splits the first line into the most columns, and their names."""
    first_row = (
        source.spark.read.text(source.path).select(F.col("value").cast("binary")).head()
    )
    if first_row is None:
        raise ValueError(f"{source.path} has no header")
    line = bytes(first_row[0]).decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
    candidates = [(sep, next(csv.reader([line], delimiter=sep))) for sep in SEPARATORS]
    return max(candidates, key=lambda candidate: len(candidate[1]))


def _cast_columns(
    header: Sequence[str],
    cells: Iterable[Column],
    schema: str | None,
    sort_key: Column,
    position: str | None,
) -> list[Column]:
    column_types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    named_cells = zip(header, cells, strict=True)
    columns = [
        _cast_cell(cell, column_types.get(name)).alias(name)
        for name, cell in named_cells
    ]
    return [*columns, sort_key.alias(position)] if position else columns


def _cast_cell(cell: Column, data_type: DataType | None) -> Column:
    if data_type == DateType():
        return parse_date(cell, allow_time=True)
    if data_type == DoubleType():
        return parse_decimal(cell)
    if data_type == IntegerType():
        # Spreadsheets write the year 2025 as 2025.0 when its column contains a blank.
        number = parse_decimal(cell)
        return F.when(number == F.rint(number), number.try_cast("int"))
    return cell.try_cast(data_type) if data_type else cell
