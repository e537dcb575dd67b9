"""Parse GDP data in wide or long format from the first sheet of a workbook."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    flatten,
    lit,
    map_filter,
    map_keys,
    struct,
    transform,
    when,
)

from countrymart.functions.arrays import last_match, let
from countrymart.sources.decoders import decode_first_sheet

# Header of the country name column in wide format. All other headers are years.
WIDE_NAME_HEADER = "Country"

# Headers of the country name, year and value columns in long format.
LONG_HEADERS = ("Country Name", "Year", "Value")


def parse_gdp_file(file_bytes: Column) -> Column:
    """Parse a workbook into ``rows``, one per GDP cell including empty cells, or set ``problem`` on error."""
    return let(
        decode_first_sheet(file_bytes),
        lambda sheet: let(
            _layout(sheet["rows"]), lambda layout: _unpivot(sheet, layout)
        ),
    )


def _layout(rows: Column) -> Column:
    """Locate the name, year and value columns from the headers in row 1; null if neither format matches."""

    def detect_layout(headers: Column) -> Column:
        def find_column_index(header: str) -> Column:
            return array_min(
                map_keys(map_filter(headers, lambda _, text: text == header))
            )

        def build_layout(
            name_idx: Column, year_idx: Column, value_indices: Column
        ) -> Column:
            fields = {
                "headers": headers,
                "name": name_idx,
                "year": year_idx,
                "figures": value_indices,
            }
            return struct(
                *(field.alias(field_name) for field_name, field in fields.items())
            )

        country_idx = find_column_index(WIDE_NAME_HEADER)
        name_idx, year_idx, value_idx = map(find_column_index, LONG_HEADERS)
        wide_layout = build_layout(
            country_idx, lit(None), array_remove(map_keys(headers), country_idx)
        )
        is_long = name_idx.isNotNull() & year_idx.isNotNull() & value_idx.isNotNull()
        return when(country_idx.isNotNull(), wide_layout).when(
            is_long, build_layout(name_idx, year_idx, array(value_idx))
        )

    return let(last_match(rows, lambda row: row["number"] == 1)["cells"], detect_layout)


def _unpivot(sheet: Column, layout: Column) -> Column:
    def build_gdp_record(row: Column, column_idx: Column) -> Column:
        cells = row["cells"]
        header_year = when(layout["year"].isNull(), layout["headers"][column_idx])
        return struct(
            row["number"].alias("sheet_row"),
            column_idx.alias("column_no"),
            cells[layout["name"]].alias("country_name"),
            header_year.otherwise(cells[layout["year"]]).alias("year_text"),
            cells[column_idx].alias("gdp_text"),
        )

    data_rows = F.filter(sheet["rows"], lambda row: row["number"] > 1)
    records_by_row = transform(
        data_rows,
        lambda row: transform(
            layout["figures"], lambda column_idx: build_gdp_record(row, column_idx)
        ),
    )
    layout_error = when(
        sheet.isNotNull() & layout.isNull(), "the first sheet is neither wide nor long"
    )
    return struct(
        when(layout.isNotNull(), flatten(records_by_row)).alias("rows"),
        coalesce(sheet["problem"], layout_error).alias("problem"),
    )
