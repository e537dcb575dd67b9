"""UDFs that parse Excel workbooks and XML files on the executors.

Spark has no Excel reader, and its XML reader drops whitespace-only text and accepts some
malformed files. These helpers only extract raw values; downstream Spark expressions interpret them.

This module is pickled by value and shipped to the executors, so it imports nothing else from the library.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The XLSX escape sequence for control characters that are invalid in XML.
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def xml_records(file_bytes: Column) -> Column:
    """Parse the ``field`` elements of each ``data/record`` into ``rows``, or report the error in ``problem``."""
    return _decode(
        file_bytes,
        _parse_xml_records,
        "array<struct<name: string, key: string, text: string>>",
    )


def decode_first_sheet(file_bytes: Column) -> Column:
    """Parse the non-empty rows of a workbook's first sheet into ``rows``, or report the error in ``problem``."""
    return _decode(
        file_bytes, _parse_sheet_rows, "struct<number: int, cells: map<int, string>>"
    )


def _decode(
    file_bytes: Column, parse: Callable[[bytes], list], row_type: str
) -> Column:
    result_type = StructType.fromDDL(f"rows array<{row_type}>, problem string")
    arrow_type = to_arrow_type(result_type)

    def try_parse(data: bytes | None) -> pa.Array:
        try:
            return pa.array([None if data is None else (parse(data), None)], arrow_type)
        except MemoryError:
            raise
        except Exception as error:
            # Catch broadly: each codec and compression method raises its own exception types on corrupt input.
            error_message = f"{type(error).__name__}: {error}".encode(
                errors="replace"
            ).decode()
            return pa.array([(None, error_message)], arrow_type)

    def decode(files: pa.Array) -> pa.Array:
        return pa.concat_arrays([try_parse(file.as_py()) for file in files])

    return arrow_udf(decode, result_type)(file_bytes)


def _parse_xml_records(data: bytes) -> list[list[tuple]]:
    return [
        [
            (field.get("name"), field.get("key"), field.text)
            for field in record.findall("field")
        ]
        for record in _iter_elements(io.BytesIO(data), "data", "record")
    ]


def _iter_elements(
    document: IO[bytes], parent_tag: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the ``parent_tag/tag`` elements under the root, discarding each after use to limit memory usage."""
    ancestors = []
    for event, element in ElementTree.iterparse(document, ("start", "end")):
        if event == "start":
            ancestors.append(element)
            continue
        ancestors.pop()
        if len(ancestors) == 2:
            if (ancestors[1].tag, element.tag) == (parent_tag, tag):
                yield element
            ancestors[1].remove(element)


def _parse_sheet_rows(data: bytes) -> list[tuple[int, dict[int, str]]]:
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        workbook_path = dict(_related_parts(archive, "").values())["officeDocument"]
        parts = _related_parts(archive, workbook_path)
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        ns = workbook.tag.removesuffix("workbook")
        first_sheet = workbook.findall(f"{ns}sheets/{ns}sheet")[0]
        (sheet_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        shared_strings = []
        if strings_path := dict(parts.values()).get("sharedStrings"):
            shared_strings = [
                _rich_text(item, ns)
                for item in ElementTree.fromstring(archive.read(strings_path))
            ]
        with archive.open(parts[sheet_id][1]) as sheet:
            return _parse_non_empty_rows(sheet, ns, shared_strings)


def _parse_non_empty_rows(
    sheet: IO[bytes], ns: str, shared_strings: Sequence[str]
) -> list[tuple[int, dict[int, str]]]:
    rows: dict[int, dict[int, str]] = {}
    row_no = 0
    for row in _iter_elements(sheet, f"{ns}sheetData", f"{ns}row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row.findall(f"{ns}c"):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if text := _cell_text(cell, ns, shared_strings):
                rows.setdefault(row_no, {})[column_no] = text
    return list(rows.items())


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in relationships
    }


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference (28 for ``AB7``), or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_text(
    cell: ElementTree.Element, ns: str, shared_strings: Sequence[str]
) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext(f"{ns}v")
    if cell_type == "inlineStr":
        return "".join(_rich_text(item, ns) for item in cell.findall(f"{ns}is"))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "b":
        return "FALSE" if value == "0" else "TRUE"
    return value


def _rich_text(item: ElementTree.Element, ns: str) -> str:
    """Concatenate and unescape a string item's text and rich text runs, excluding phonetic guides."""
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
