"""Builders for CSV, XML and XLSX source files containing synthetic test data."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_csv(rows, **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def build_population_xml(records) -> bytes:
    """Build a population XML file from (name, code, year, population) records. None leaves a field empty."""

    def build_field(name, text, key=None):
        key_attribute = "" if key is None else f" key={quoteattr(key)}"
        return f'<field name="{name}"{key_attribute}>{"" if text is None else escape(str(text))}</field>'

    body = "".join(
        f"<record>{build_field('Country or Area', name, code)}{build_field('Item', 'People')}"
        f"{build_field('Year', year)}{build_field('Value', population)}</record>"
        for name, code, year, population in records
    )
    return f'<?xml version="1.0" encoding="utf-8"?><Root><data>{body}</data></Root>'.encode()


def workbook(rows, shared: bool = True, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build an XLSX workbook with ``rows`` on its first sheet, omitting cells whose value is None."""
    shared_strings = []

    def build_cell(row, column, value):
        column_letters = (chr(64 + column // 26) if column >= 26 else "") + chr(
            65 + column % 26
        )
        if not isinstance(value, str):
            return f'<c r="{column_letters}{row}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{column_letters}{row}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return (
            f'<c r="{column_letters}{row}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        )

    sheet_data = "".join(
        f'<row r="{row_number}">'
        + "".join(
            build_cell(row_number, column, value)
            for column, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )
    return build_workbook_from_xml(sheet_data, "".join(shared_strings), method)


def build_workbook_from_xml(
    sheet_data: str, shared_strings: str = "", method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an XLSX workbook from raw XML, storing its first sheet after the second in the archive."""

    def build_relationships(*entries):
        elements = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    def build_worksheet(rows_xml):
        return f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships(("a", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            '<sheets><sheet name="GDP" r:id="b"/><sheet name="About" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("c", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_worksheet(""),
        "xl/worksheets/sheet2.xml": build_worksheet(sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, method)
    return buffer.getvalue()
