"""Parse quality-of-life survey CSV files, matching columns by header name rather than position."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    concat,
    exists,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from countrymart.functions.arrays import let
from countrymart.operators.constraints import first_rejection_reason
from countrymart.schemas import ABSENT_COLUMNS, METRIC_HEADERS

# Maps survey CSV headers to output column names.
SURVEY_HEADERS = {
    "country": "country",
    **{
        f"{header} {suffix.title()}": f"{metric}_{suffix}"
        for metric, header in METRIC_HEADERS.items()
        for suffix in ("value", "category")
    },
}
REQUIRED_HEADERS = ("country", "Quality of Life Value")

# Cell values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null")

# Corrupt record column: the raw text of a record with more cells than headers, otherwise null.
MALFORMED_RECORD = "malformed_record"
TOO_MANY_CELLS = "a record has more cells than there are headers"

# An opening quote is recognized only at the start of a cell. The patterns never backtrack, so they run in linear time.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_NEXT_RECORD = rf"\G[\r\n]*+(?!\z)({_CELL}(?:,{_CELL})*+)(?![^\r\n])"
_ALL_QUOTES_CLOSED = rf"\A{_CELL}(?:[,\r\n]{_CELL})*+\z"
_QUOTED_CELL = rf'(?s)"({_QUOTED_TEXT})"(.*)'


def parse_survey_file(file_bytes: Column) -> Column:
    """Parse a CSV file into survey ``rows``, or reject the whole file and set ``problem``.

    The text is split with regular expressions because Spark's CSV functions require one fixed schema for all
    files, and keep the quotes in a cell that has text after its closing quote.
    """
    text = regexp_replace(
        try_validate_utf8(file_bytes.cast("string")), r"\A\x{FEFF}", ""
    )
    parsed = let(
        text,
        lambda text: let(
            _split_records(text), lambda records: _parse_rows_or_error(text, records)
        ),
    )
    return when(file_bytes.isNotNull(), parsed)


def scan_survey_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read a survey CSV export, which may exceed task memory, and add a ``MALFORMED_RECORD`` column.

    Unrecognized headers become snake_case columns. All files must have the same header. Each file is streamed
    by a single task. If no cell contains a line break, disable ``multi_line`` so Spark can split files across tasks.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    headers = spark.read.csv(str(path), **options).columns
    if missing := [header for header in REQUIRED_HEADERS if header not in headers]:
        raise ValueError(f"{path} lacks the headers {missing}")
    column_names = _column_names(headers)
    schema = StructType(
        [StructField(header, StringType()) for header in (*headers, MALFORMED_RECORD)]
    )
    raw_df = spark.read.csv(
        str(path), schema, columnNameOfCorruptRecord=MALFORMED_RECORD, **options
    )
    # Count cells because Spark also flags records as corrupt when they only lack trailing cells.
    cell_count = regexp_count(concat(lit(","), MALFORMED_RECORD), lit(f",{_CELL}"))
    return raw_df.toDF(*column_names, MALFORMED_RECORD).select(
        *(_null_if_missing(col(name)).alias(name) for name in column_names),
        when(cell_count > len(headers), col(MALFORMED_RECORD)).alias(MALFORMED_RECORD),
    )


def _column_names(headers: list[str]) -> list[str]:
    reserved = {
        *SURVEY_HEADERS.values(),
        MALFORMED_RECORD,
        ABSENT_COLUMNS,
        "country_norm",
        "country_key",
        "reason",
    }
    names = []
    for position, header in enumerate(headers, start=1):
        normalized = re.sub(r"\W+", "_", header.lower())
        names.append(
            SURVEY_HEADERS.get(
                header,
                (
                    f"{normalized}_{position}"
                    if normalized in {*reserved, *names}
                    else normalized
                ),
            )
        )
    return names


def _null_if_missing(cell: Column) -> Column:
    return when(~cell.isin(*MISSING_TOKENS), cell)


def _split_records(text: Column) -> Column:
    """Split CSV text into one array of cells per record, header first, skipping empty lines."""

    def unquote(cell: Column) -> Column:
        quoted_text, trailing_text = (
            regexp_extract(cell, _QUOTED_CELL, group) for group in (1, 2)
        )
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
        return when(cell.startswith('"'), unquoted).otherwise(cell)

    def split_cells(record: Column) -> Column:
        raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"))
        return transform(raw_cells, unquote)

    return transform(regexp_extract_all(text, lit(_NEXT_RECORD)), split_cells)


def _parse_rows_or_error(text: Column, records: Column) -> Column:
    header = get(records, 0)
    data_rows = F.slice(records, 2, array_size(records))
    missing_headers = array_except(lit(list(REQUIRED_HEADERS)), header)
    error = first_rejection_reason(
        {
            "the text is not UTF-8": text.isNull(),
            "a quote is left open": ~text.rlike(_ALL_QUOTES_CLOSED),
            "a required header is missing": header.isNull()
            | (size(missing_headers) > 0),
            TOO_MANY_CELLS: exists(data_rows, lambda cells: size(cells) > size(header)),
        }
    )
    indices = transform(
        lit(list(SURVEY_HEADERS)),
        lambda header_name: array_position(header, header_name).cast("int") - 1,
    )
    rows = let(
        indices,
        lambda indices: transform(data_rows, lambda cells: _survey_row(cells, indices)),
    )
    return let(
        error,
        lambda error: struct(
            when(error.isNull(), rows).alias("rows"), error.alias("problem")
        ),
    )


def _survey_row(cells: Column, indices: Column) -> Column:
    """Build a survey row struct from the cells at ``indices``, which follow ``SURVEY_HEADERS`` order."""
    values = transform(indices, lambda index: _null_if_missing(get(cells, index)))
    indexed_names = enumerate(SURVEY_HEADERS.values())
    missing_cols = F.filter(
        lit(list(SURVEY_HEADERS.values())), lambda _, i: indices[i] < 0
    ).alias(ABSENT_COLUMNS)
    return let(
        values,
        lambda values: struct(
            *(values[i].alias(name) for i, name in indexed_names), missing_cols
        ),
    )
