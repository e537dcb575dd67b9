"""Naive pure-Python reference implementations of the library's Spark logic."""

import csv
import io
from xml.etree import ElementTree

from countrymart.sources.survey_csv import MISSING_TOKENS, SURVEY_HEADERS


def edit_distance(a: str, b: str) -> int:
    costs = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        previous_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    previous_costs[j] + (char_a != char_b),
                    previous_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def canonicalize_name(raw_name, aliases):
    name = (raw_name or "").strip().lower()
    return aliases.get(name, name) if name else None


def survey_rows(content: bytes) -> list[tuple] | None:
    """Parse a survey file into rows with Python's CSV reader. Return None if the file is malformed."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    # Append a sentinel row to detect an unclosed quote, which would make it part of the quoted field.
    *records, last_record = filter(
        None, csv.reader(io.StringIO(text + "\nlast,line", newline=""))
    )
    header, *data_rows = records or [[]]
    if last_record != ["last", "line"] or not {
        "country",
        "Quality of Life Value",
    } <= set(header):
        return None
    if any(len(cells) > len(header) for cells in data_rows):
        return None
    row_dicts = [dict(reversed([*zip(header, cells)])) for cells in data_rows]
    return [
        tuple(
            None if row.get(name) in MISSING_TOKENS else row.get(name)
            for name in SURVEY_HEADERS
        )
        for row in row_dicts
    ]


def population_rows(content: bytes) -> list[tuple] | None:
    """Parse a population XML file into rows with XPath. Return None if the file is malformed."""
    try:
        root = ElementTree.fromstring(content)
    except ElementTree.ParseError:
        return None
    rows = []
    for record in root.findall("data/record"):
        country, year, value = (
            [ElementTree.Element("absent"), *record.findall(f"field[@name='{name}']")][
                -1
            ]
            for name in ("Country or Area", "Year", "Value")
        )
        rows.append((country.text, country.get("key"), year.text, value.text))
    return rows
