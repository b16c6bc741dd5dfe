"""Tests for reading, archiving and restoring CSV exports. All data is synthetic."""

import gzip
from datetime import datetime

import pytest

from gatebook import LENIENT, Convention
from gatebook.cli import main
from gatebook.schema import RECORD_COLUMNS
from gatebook.sinks.conformed import conform_exports
from gatebook.sources.archive import archive_exports, restore_exports
from gatebook.sources.exports import load_typed_exports, scan_exports
from gatebook.sources.lines import read_headers
from gatebook.streaming.ingest import ExportIngest
from tests.builders import TITLE_HEADER, UPPER_HEADER, make_csv_line, make_df, write_csv
from tests.comparison import assert_same_rows, collect_rows
from tests.scale import count_rows_read

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"
NAME_COLUMNS = ("last_name", "first_name")


def test_parses_fields_with_default_and_lenient_conventions(spark, tmp_path):
    quoted_lines = ['"A ""B"", C",x', '"D, E", f ', '"",NULL', 'N/A,"G\\"']
    write_csv(tmp_path / "a.csv", *quoted_lines, "", "  ", ",", "#H" + ",x" * 40)
    common_rows = [("D, E", " f "), (None, None), ("#H", "x")]
    assert_same_rows(
        load_typed_exports(spark, str(tmp_path)).select(*NAME_COLUMNS),
        [*common_rows, ('"A ""B"", C"', "x"), (None, "NULL"), ("N/A", "G\\")],
    )
    assert_same_rows(
        load_typed_exports(spark, str(tmp_path), LENIENT).select(*NAME_COLUMNS),
        [*common_rows, ('A "B", C', "x"), (None, None), (None, "G\\")],
    )


def test_null_markers_can_contain_special_characters(spark, tmp_path):
    write_csv(tmp_path / "a.csv", "\\N,can't say", "N,NULL")
    loaded = load_typed_exports(
        spark, str(tmp_path), Convention(missing_words=("\\N", "can't say"))
    )
    assert_same_rows(loaded.select(*NAME_COLUMNS), [(None, None), ("N", "NULL")])


def test_parses_numeric_columns(spark, tmp_path):
    expected = {
        "007": (7, 7.0),
        "-2": (-2, -2.0),
        "+3": (3, 3.0),
        "3.0": (None, 3.0),
        "2147483648": (None, 2147483648.0),
        " 4": (None, None),
        "5d": (None, None),
        "Infinity": (None, None),
    }
    lines = (
        make_csv_line(uin=text, total_people=text, badge_number=text)
        for text in expected
    )
    write_csv(tmp_path / "a.csv", *lines)
    loaded = load_typed_exports(spark, str(tmp_path), LENIENT)
    assert {
        row.uin: (row.total_people, row.badge_number) for row in loaded.collect()
    } == expected


def test_scans_recursively_and_ignores_non_csv_files(spark, tmp_path):
    (tmp_path / "2022").mkdir()
    write_csv(tmp_path / "2022" / "a b+c%.csv", "ALDER")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"{TITLE_HEADER}\r\nBIRCH\r\n".encode())
    )
    (tmp_path / "notes.txt").write_text("not\na release\n")
    assert_same_rows(
        scan_exports(spark, str(tmp_path)).select("file_name", "last_name"),
        [("a b+c%.csv", "ALDER"), ("b.csv.gz", "BIRCH")],
    )


def test_resolves_columns_by_header_name(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        make_csv_line(last_name="ALDER", caller_room="1", total_people=2),
    )
    write_csv(
        tmp_path / "b.csv", "9,x,BIRCH", header='\ufeff"Caller room",Note,LAST_NAME'
    )
    write_csv(tmp_path / "c.csv", "," * 30 + "CEDAR", header="Note," * 30 + "Last Name")
    loaded = load_typed_exports(spark, str(tmp_path), by_name=True)
    assert loaded.columns == list(RECORD_COLUMNS)
    assert_same_rows(
        loaded.select("last_name", "caller_room", "total_people"),
        [("ALDER", "1", 2), ("BIRCH", "9", None), ("CEDAR", None, None)],
    )


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        (
            {"total_people": 1, "appt_end": "6/1/22 9:00"},
            "unreadable appt_end: 6/1/22 9:00",
        ),
        ({"total_people": "many"}, "unreadable total_people"),
    ],
)
def test_strict_load_fails_on_unparseable_value(spark, tmp_path, fields, complaint):
    write_csv(tmp_path / "a.csv", make_csv_line(**fields))
    with pytest.raises(Exception, match=complaint):
        load_typed_exports(spark, str(tmp_path), strict=True).collect()


def test_strict_load_accepts_null_timestamps_and_unparseable_arrival_time(
    spark, tmp_path
):
    write_csv(tmp_path / "a.csv", make_csv_line(total_people=1, toa="NO SCAN"))
    assert len(load_typed_exports(spark, str(tmp_path), strict=True).collect()) == 1


@pytest.fixture(scope="module")
def archive(spark):
    texts = [
        "",
        " ",
        UPPER_HEADER,
        *(f' N{n},"a, b" ' for n in range(400)),
        "",
        UPPER_HEADER,
    ]
    texts += ["\ufeff" + UPPER_HEADER, "\t"]
    lines = [
        ("long 100%.csv", line_no, text) for line_no, text in enumerate(texts, start=1)
    ]
    lines += [("../short.csv", 1, TITLE_HEADER), ("../short.csv", 2, "ALDER")]
    return make_df(spark, LINES_SCHEMA, lines).repartition(7)


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("lines_per_piece", [None, 81])
def test_restore_and_archive_round_trip_is_lossless(
    spark, archive, tmp_path, configure, lines_per_piece
):
    export_dir = str(tmp_path / "files")
    restore_exports(archive, export_dir, lines_per_piece=lines_per_piece)
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert_same_rows(archive_exports(spark, export_dir), collect_rows(archive))
    assert [path.name for path in tmp_path.iterdir()] == ["files"]


def test_archive_rejects_duplicate_file_names(spark, tmp_path):
    for month in ("june", "july"):
        (tmp_path / month).mkdir()
        write_csv(tmp_path / month / "log.csv", "ALDER")
    with pytest.raises(ValueError, match="2 files named log.csv"):
        archive_exports(spark, str(tmp_path))


@pytest.mark.parametrize("lines_per_piece", [2, 100])
def test_split_file_yields_same_rows_as_unsplit_file(
    spark, archive, tmp_path, lines_per_piece
):
    archive = archive.filter(f"line_no <= {lines_per_piece * 5}")
    unsplit_dir = str(tmp_path / "whole")
    split_dir = str(tmp_path / "pieces")
    restore_exports(archive, unsplit_dir)
    restore_exports(archive, split_dir, lines_per_piece=lines_per_piece)
    assert len(list(tmp_path.glob("pieces/file_name=long*/piece=*"))) == 5
    assert_same_rows(
        scan_exports(spark, split_dir), collect_rows(scan_exports(spark, unsplit_dir))
    )
    assert_same_rows(
        scan_exports(spark, split_dir, by_name=True),
        collect_rows(scan_exports(spark, unsplit_dir)),
    )


def test_tab_lines_are_not_treated_as_blank_in_batch_or_streaming(
    spark, tmp_path, configure
):
    files = {
        "a.csv": ["\t", "FIRST,r", "SECOND,r"],
        "b.csv": ["", "H", " \t", *["LATER"] * 99],
    }
    lines = [
        (name, n, text) for name in files for n, text in enumerate(files[name], start=1)
    ]
    export_dir = str(tmp_path / "files")
    restore_exports(make_df(spark, LINES_SCHEMA, lines), export_dir, lines_per_piece=60)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    expected = [("FIRST",), ("SECOND",), (" \t",), *[("LATER",)] * 99]
    assert_same_rows(scan_exports(spark, export_dir).select("last_name"), expected)
    ingest_job = ExportIngest(spark, export_dir, str(tmp_path / "ingest"))
    ingest_job.start().awaitTermination()
    assert_same_rows(ingest_job.records().select("last_name"), expected)


@pytest.fixture
def command(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its Parquet output."""

    def run(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "output")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run


def test_split_file_is_audited_and_quarantined_as_one_file(archive, tmp_path, command):
    restore_exports(
        archive.filter("file_name LIKE 'long%'"), f"{tmp_path}/in", lines_per_piece=100
    )
    audit = command("audit", tmp_path / "in").select(
        "layout", "record_lines", "ragged_lines"
    )
    assert_same_rows(audit, [("upper", 403, 401)])
    quarantined = command("quarantine", tmp_path / "in", tmp_path / "strict").select(
        "line_no"
    )
    assert_same_rows(quarantined, [(n,) for n in range(4, 408) if n != 404])


def test_timestamp_formats_and_column_types_are_configurable(tmp_path, command):
    lines = ["12.03.2023 02:30,007,3000000000", "3/12/2023 9:00,7.5,x", "junk,,"]
    write_csv(
        tmp_path / "a.csv", *lines, header="Appointment Start Date,BDGNBR,Total People"
    )
    format_args = [
        "--time-form",
        "appt_start",
        "slash",
        "--time-form",
        "all",
        "dd.MM.yyyy HH:mm",
    ]
    type_args = ["--type", "badge_number", "int", "--type", "total_people", "bigint"]
    loaded = command("load", tmp_path, "--by-name", *format_args, *type_args)
    assert_same_rows(
        loaded.select("appt_start", "badge_number", "total_people"),
        [
            (datetime(2023, 3, 12, 2, 30), 7, 3_000_000_000),
            (datetime(2023, 3, 12, 9), None, None),
            (None, None, None),
        ],
    )
    with pytest.raises(ValueError, match="toa"):
        Convention(types={"toa": "int"})


def test_report_includes_custom_bin_edges(tmp_path, command):
    write_csv(
        tmp_path / "a.csv",
        *(make_csv_line(total_people=size) for size in (1, 5, 10, 11)),
    )
    report = command("report", tmp_path, "--edges", "--bins", "party_size", 0, 10, 2)
    bins = report.filter("statistic = 'party_size_histogram'").select(
        "lo", "hi", "count"
    )
    assert_same_rows(bins, [(0.0, 5.0, 1), (5.0, 10.0, 2)])
    assert report.filter("lo IS NOT NULL").count() == 49 + 99 + 2


def test_conform_reports_unparseable_timestamps(tmp_path, command):
    (tmp_path / "in").mkdir()
    write_csv(
        tmp_path / "in" / "a.csv",
        make_csv_line(toa="soon", appt_made="NULL", appt_end=" "),
    )
    unparseable = command("conform", tmp_path / "table", tmp_path / "in").drop("origin")
    assert_same_rows(
        unparseable, [("a.csv", "toa", "soon"), ("a.csv", "appt_end", " ")]
    )


def test_conform_reads_headers_without_scanning_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "abc":
        write_csv(
            tmp_path / "in" / f"{name}.csv", *[make_csv_line(last_name="ALDER")] * 500
        )
    source_dirs = {"releases": str(tmp_path / "in")}
    target_path = str(tmp_path / "table")
    assert (
        1500
        < count_rows_read(
            spark, lambda: conform_exports(spark, source_dirs, target_path)
        )
        < 1520
    )


def test_header_is_first_non_blank_line_of_each_file(spark, tmp_path):
    texts = {
        "nil": "",
        "blank": "\n \n",
        "late": "\n \nA\n1\n",
        "tab": "\t\nA\n",
        "two": "A\nA\n",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"B\n1\n"))
    headers = read_headers(spark, str(tmp_path))
    assert_same_rows(
        headers.selectExpr("substring_index(file_path, '/', -1)", "line"),
        [
            ("late.csv", "A"),
            ("tab.csv", "\t"),
            ("two.csv", "A"),
            ("packed.csv.gz", "B"),
        ],
    )
