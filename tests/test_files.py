"""Tests for source file ingestion. The files built here are synthetic, and many are intentionally corrupted."""

import random
import zipfile
from collections import Counter

import pytest

from countrymart.audits.sources import audit_files
from countrymart.plans import queries, staging
from countrymart.registry import all_queries
from countrymart.sources.files import HIDDEN_FILE, extract, read_file_folder
from countrymart.sources.population_xml import scan_population_xml
from countrymart.sources.store import TableStore
from countrymart.sources.survey_csv import scan_survey_csv
from tests import brute_force
from tests.made_up_files import (
    build_csv,
    workbook,
    build_workbook_from_xml,
    build_population_xml,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    create_table_df,
    write_folder,
)

HEADER = b"country,Quality of Life Value"


def delivery(spark, kind, contents):
    return create_table_df(
        spark,
        "source_files",
        [(i, kind, f"{i}.{kind}", data) for i, data in enumerate(contents)],
    )


def get_unreadable_file_ids(extracted):
    return [
        file_id for (file_id,) in collect_sorted_rows(extracted.unreadable(), "file_id")
    ]


def test_survey_fields_are_mapped_by_header_and_kept_as_raw_strings(spark):
    content = (
        "\ufeffQuality of Life Value,Extra,country,Safety Value,country\r\n"
        '\r\n: \'1.5\',x," Say ""Hi"",\r\nLand ", 7 ,ignored\r\n'
        '"N/A",,none\n'
        "NULL"
    )
    survey_df = extract(spark, delivery(spark, "csv", [content.encode()])).quality()
    assert collect_sorted_rows(
        survey_df, "country", "quality_of_life_value", "safety_value", "climate_value"
    ) == [
        (None, None, None, None),
        (' Say "Hi",\r\nLand ', ": '1.5'", " 7 ", None),
        ("none", None, None, None),
    ]


def test_malformed_survey_file_yields_no_rows_and_reports_reason(spark):
    reasons = {
        b"": "a required header is missing",
        b"Country,Quality of Life Value\na,1": "a required header is missing",
        HEADER + b"\na,1\n\xe9,2": "the text is not UTF-8",
        HEADER.decode().encode("utf-16"): "the text is not UTF-8",
        HEADER + b'\na,1\n"b,2\n': "a quote is left open",
        HEADER + b"\na,1\nb,2,": "a record has more cells than there are headers",
    }
    extracted = extract(spark, delivery(spark, "csv", reasons))
    assert extracted.quality().isEmpty()
    assert collect_sorted_rows(extracted.unreadable(), "file_id", "reason") == list(
        enumerate(reasons.values())
    )


def test_survey_parser_matches_python_csv_reader_on_fuzzed_input(spark):
    rng = random.Random(6)
    tokens = ['"', '"', '""', ",", "\n", "\r\n", "\r", "a", " ", "NA", "é🌟", " ", "\\"]
    files = [
        HEADER + b",Safety Value\n" + "".join(rng.choices(tokens, k=12)).encode()
        for _ in range(1500)
    ]
    extracted = extract(spark, delivery(spark, "csv", files))
    parsed = list(enumerate(map(brute_force.survey_rows, files)))
    assert get_unreadable_file_ids(extracted) == [
        i for i, rows in parsed if rows is None
    ]
    assert_same_rows(
        extracted.quality().collect(),
        [(i, *row) for i, rows in parsed for row in rows or ()],
    )


def test_survey_file_with_many_records_and_large_field_is_not_truncated(spark):
    large_field = 'a"\n,' * 100_000
    content = build_csv(
        [HEADER.decode().split(","), [large_field, "1"], *[["b", "2"]] * 50_000]
    )
    countries = collect_sorted_rows(
        extract(spark, delivery(spark, "csv", [content])).quality(), "country"
    )
    assert Counter(countries) == {(large_field,): 1, ("b",): 50_000}


@pytest.mark.parametrize("shared", [True, False])
def test_wide_and_long_sheets_yield_one_row_per_gdp_cell(spark, shared):
    wide_rows = [
        [2020, "Country", None, "Notes"],
        [1.5, " A & B ", "no header", "ok"],
        [],
        [None, None, None, "x"],
    ]
    long_rows = [
        [*[None] * 26, "Value", "Year", "Unit", "Country Name"],
        [*[None] * 26, "7", 2021, "m", "C"],
        ["stray"],
    ]
    files_df = delivery(
        spark, "xlsx", [workbook(rows, shared) for rows in (wide_rows, long_rows)]
    )
    assert collect_sorted_rows(extract(spark, files_df).gdp()) == [
        (0, 2, 1, " A & B ", "2020", "1.5"),
        (0, 2, 4, " A & B ", "Notes", "ok"),
        (0, 4, 1, None, "2020", None),
        (0, 4, 4, None, "Notes", "x"),
        (1, 2, 27, "C", "2021", "7"),
        (1, 3, 27, None, None, None),
    ]


def test_parses_cells_with_missing_references_rich_text_or_formulas(spark):
    content = build_workbook_from_xml(
        '<row><c t="s"><v>0</v></c><c><v>2020</v></c></row>'
        '<row><c t="s"><v>1</v></c><c t="str"><f>1+1</f><v>2</v></c></row>',
        "<si><t>Country</t></si><si><r><t>Or</t></r><r><t>via_x000D_</t></r><rPh><t>guide</t></rPh></si>",
    )
    assert collect_sorted_rows(
        extract(spark, delivery(spark, "xlsx", [content])).gdp()
    ) == [(0, 2, 2, "Orvia\r", "2020", "2")]


def test_rejects_malformed_workbooks_but_accepts_header_only_workbook(spark):
    valid_file = workbook([["Country", 2020], ["A", 1]])
    malformed_files = [
        b"",
        b"text",
        valid_file[: len(valid_file) // 2],
        workbook([]),
        workbook([[], ["Country", 2020], ["A", 1]]),
        workbook([["country", "Year", "Value"], ["A", 2020, 1]]),
        build_workbook_from_xml("<row>"),
        build_workbook_from_xml('<row><c t="s"><v>9</v></c></row>'),
        build_workbook_from_xml('<row r="99999999999"><c><v>1</v></c></row>'),
    ]
    extracted = extract(
        spark,
        delivery(spark, "xlsx", [*malformed_files, workbook([["Country", 2020]])]),
    )
    assert get_unreadable_file_ids(extracted) == list(range(len(malformed_files)))
    assert extracted.gdp().isEmpty()


def test_parses_workbook_years_and_values_from_text_and_numeric_cells(spark, tmp_path):
    content = workbook(
        [["Country", "2020.0", 2021, "Notes"], ["A", " 1.5E+03 ", "1,234", 7]]
    )
    data_dir = write_folder(tmp_path, source_files=[(1, "xlsx", "gdp.xlsx", content)])
    cells_df = queries.extract_gdp_workbooks(spark, data_dir)
    assert collect_sorted_rows(cells_df, "column_no", "year_value", "gdp_value") == [
        (2, 2020, 1500),
        (3, 2021, None),
        (4, None, 7),
    ]


def test_population_fields_are_matched_by_name_using_last_occurrence(spark):
    document = """<Any><record><field name="Year">outside</field></record>
      <data>
        <record>
          <field name="Value">1</field><field name="Year"> 2020 </field><field name="Value"/>
          <field name="Country or Area" key="OLD">old</field><field name="Country or Area">é &amp; b</field>
        </record>
        <record/>
      </data>
      <data><record><field name="Country or Area" key=""> </field></record></data>
    </Any>"""
    latin1_document = '<?xml version="1.0" encoding="ISO-8859-1"?>' + document
    files = [
        document.encode(),
        document.encode("utf-16"),
        latin1_document.encode("latin-1"),
    ]
    records = [
        (None, None, None, None),
        (" ", "", None, None),
        ("é & b", None, " 2020 ", None),
    ]
    expected = [(i, *record) for i in range(len(files)) for record in records]
    assert (
        collect_sorted_rows(extract(spark, delivery(spark, "xml", files)).population())
        == expected
    )


def test_malformed_population_files_yield_no_rows(spark):
    valid_file = build_population_xml([("A", "AAA", 2020, 1), ("B", "BBB", 2020, 2)])
    external_entity_file = (
        b'<!DOCTYPE R [<!ENTITY e SYSTEM "file:///made/up">]><R>&e;</R>'
    )
    malformed_files = [
        b"",
        valid_file[:-3],
        valid_file + b"junk",
        valid_file.replace(b">B<", b">&<"),
        valid_file.replace(b">B<", b">\xe9<"),
    ]
    extracted = extract(
        spark, delivery(spark, "xml", [*malformed_files, external_entity_file])
    )
    assert get_unreadable_file_ids(extracted) == list(range(6))
    assert extracted.population().isEmpty()


def test_parsed_sample_files_match_brute_force(spark, medium_data):
    files = read_rows(medium_data, "source_files")
    for kind, query, parse in (
        ("csv", queries.extract_quality_csv, brute_force.survey_rows),
        ("xml", queries.extract_population_xml, brute_force.population_rows),
    ):
        matching_files = [file for file in files if file["file_kind"] == kind]
        expected = [
            (file["file_id"], *row)
            for file in matching_files
            for row in parse(file["file_bytes"]) or ()
        ]
        assert_same_rows(query(spark, medium_data).collect(), expected)


def test_file_ids_follow_path_order_and_empty_files_are_quarantined(spark, tmp_path):
    (tmp_path / "sub folder").mkdir()
    (tmp_path / "a 100%.CSV").write_bytes(HEADER + b"\nA,1")
    (tmp_path / "b.xml").write_bytes(b"")
    (tmp_path / "c.txt").write_bytes(b"notes")
    (tmp_path / "sub folder" / "é.xml").write_bytes(
        build_population_xml([("A", "AAA", 2020, 1)])
    )
    assert collect_sorted_rows(
        read_file_folder(spark, tmp_path), "file_id", "file_kind", "file_name"
    ) == [
        (1, "csv", "a 100%.CSV"),
        (2, "xml", "b.xml"),
        (3, "txt", "c.txt"),
        (4, "xml", "é.xml"),
    ]
    extracted = extract(spark, str(tmp_path))
    assert get_unreadable_file_ids(extracted) == [2, 3]
    assert collect_sorted_rows(extracted.population()) == [(4, "A", "AAA", "2020", "1")]


def test_audit_detects_duplicate_files_by_kind_and_content(spark):
    survey = HEADER + b"\nA,1\nA,1"
    files = [
        (5, "csv", "x", survey),
        (2, "csv", "y", survey),
        (3, "xml", "x", survey),
        (4, "pdf", "x", survey),
    ]
    files += [(6, "csv", "x", HEADER), (7, "csv", "x", b""), (8, "csv", "z", b"")]
    assert collect_sorted_rows(
        audit_files(create_table_df(spark, "source_files", files))
    ) == [
        (2, "csv", True, 2, len(survey), None),
        (3, "xml", False, 0, len(survey), None),
        (4, "pdf", False, 0, len(survey), None),
        (5, "csv", True, 2, len(survey), 2),
        (6, "csv", True, 0, len(HEADER), None),
        (7, "csv", False, 0, 0, None),
        (8, "csv", False, 0, 0, 7),
    ]


def test_staging_counts_rows_files_and_spellings_per_canonical_name(spark, tmp_path):
    files = [
        (1, "csv", "a", HEADER + b"\nVietnam,1\n VIET NAM,2\n,3"),
        (2, "csv", "b", HEADER + b"\nVietnam,1"),
        (3, "xlsx", "c", workbook([["Country", 2020, 2021], ["Laos", 1]])),
        (4, "xml", "d", build_population_xml([(" ", None, 2020, 1)])),
    ]
    assert collect_sorted_rows(
        queries.stage_source_files(spark, write_folder(tmp_path, source_files=files))
    ) == [
        ("gdp", "lao pdr", 2, 1, 1),
        ("population", None, 1, 1, 1),
        ("quality_of_life", None, 1, 1, 0),
        ("quality_of_life", "viet nam", 3, 2, 2),
    ]


def test_export_scans_match_source_file_parsing(spark, tmp_path):
    survey = build_csv(
        [
            ["Extra", "Quality of Life Value", "country"],
            ["x", "N/A", 'A "B",\nC'],
            ["y", " 1 ", "D"],
        ]
    )
    population = build_population_xml(
        [(" A & B", "AB", 2020, None), ("C", None, None, 5)]
    )
    (tmp_path / "survey.csv").write_bytes(survey)
    (tmp_path / "population.xml").write_bytes(population)
    scanned_df = scan_survey_csv(spark, tmp_path / "survey.csv")
    assert scanned_df.columns == [
        "extra",
        "quality_of_life_value",
        "country",
        "malformed_record",
    ]
    assert collect_sorted_rows(scanned_df) == [
        ("x", None, 'A "B",\nC', None),
        ("y", " 1 ", "D", None),
    ]
    scanned_df = scan_population_xml(spark, tmp_path / "population.xml")
    assert_same_rows(scanned_df.collect(), brute_force.population_rows(population))
    with pytest.raises(ValueError, match="lacks the headers"):
        scan_survey_csv(spark, tmp_path / "population.xml")


def test_export_staging_quarantines_only_records_with_extra_fields(spark, tmp_path):
    (tmp_path / "survey.csv").write_bytes(
        HEADER + b',Reason\n"A\n1,B",1,x\nShort\n"C,\nD",1,234,y\nE,1,z,\n'
    )
    release = staging.stage_survey_export(
        tmp_path / "survey.csv", TableStore(spark, None)
    )
    assert collect_sorted_rows(release.read("quality_of_life")) == [
        ("A\n1,B", "1", "x"),
        ("Short", None, None),
    ]
    malformed_rows = collect_sorted_rows(
        release.read(staging.MALFORMED_TABLE), "malformed_record"
    )
    assert [text.rstrip("\n") for (text,) in malformed_rows] == [
        '"C,\nD",1,234,y',
        "E,1,z,",
    ]
    assert release.notes["survey_records"] == {"staged": 2, "malformed": 2}


def test_hidden_files_ignored_by_spark_are_quarantined(spark, tmp_path):
    input_dir = tmp_path / "_inbox"
    (input_dir / "_old").mkdir(parents=True)
    for name in ("_b.csv", ".c.csv", "_old/d.csv", "_day=1.csv", "e+f.csv"):
        (input_dir / name).write_bytes(HEADER + b"\nA,1")
    extracted = extract(spark, str(input_dir))
    assert collect_sorted_rows(extracted.unreadable(), "file_name", "reason") == [
        (name, HIDDEN_FILE) for name in (".c.csv", "_b.csv", "d.csv")
    ]
    assert collect_sorted_rows(extracted.quality(), "file_id") == [(3,), (5,)]


def test_corrupted_workbook_byte_does_not_fail_jobs_or_change_values(spark, tmp_path):
    rng, contents = random.Random(9), []
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_file = workbook([["Country", 2020], ["Kosovo", 7]], method=method)
        for offset in rng.sample(range(len(valid_file)), 100):
            contents.append(
                valid_file[:offset]
                + bytes([valid_file[offset] ^ rng.randrange(1, 256)])
                + valid_file[offset + 1 :]
            )
    data_dir = write_folder(
        tmp_path,
        source_files=[(i, "xlsx", "gdp", data) for i, data in enumerate(contents)],
    )

    def run_query(name, *columns):
        return collect_sorted_rows(all_queries()[name](spark, data_dir), *columns)

    readable_count = run_query("audit_source_files", "readable").count((True,))
    assert 0 < readable_count < len(contents)
    assert (
        run_query("extract_gdp_workbooks", "country_name", "gdp_value")
        == [("Kosovo", 7)] * readable_count
    )
    assert (
        run_query("stage_source_files", "row_count")
        == run_query("stream_source_files", "row_count")
        == [(readable_count,)]
    )
    assert run_query("etl_files_to_warehouse") == []
