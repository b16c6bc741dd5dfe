"""Test the reports on ten hand-written records against precomputed expected values."""

import pytest

from gatebook import LENIENT, jobs
from gatebook.analyses import reports
from gatebook.cli import main
from gatebook.operators.rows import RowCountError
from gatebook.schema import TYPED_RECORD_SCHEMA
from gatebook.sources.exports import load_typed_exports
from tests.builders import TITLE_HEADER, make_csv_line, make_df, write_csv
from tests.scale import written_plans

COLUMNS = ("last_name", "first_name", "middle_initial", "toa", "appt_start", "appt_end")
COLUMNS += ("total_people", "visitee_last_name", "visitee_first_name")
POTUS, STONE = ("POTUS", None), ("STONE", "KIM")

# Synthetic visits covering bin edges, times around noon and midnight, and missing name fields.
JUNE_ROWS = [
    (
        "ALDER",
        "ANN",
        "B",
        "Jun  1 2022  9:05AM",
        "6/1/2022 9:00",
        "6/1/2022 10:00",
        1,
        *POTUS,
    ),
    (
        "ALDER",
        "ANN",
        "B",
        "Jun 15 2022  1:30PM",
        "6/15/2022 13:00",
        "6/15/2022 19:40",
        200,
        *POTUS,
    ),
    (
        "ALDER",
        "ANN",
        "B",
        "Jun 16 2022  8:50AM",
        "6/16/2022 9:00",
        "6/16/2022 9:00",
        0,
        *STONE,
    ),
    (
        "BIRCH",
        "BO",
        None,
        "Jun 17 2022  8:40AM",
        "6/17/2022 10:00",
        "6/18/2022 6:00",
        201,
        *STONE,
    ),
    (
        "BIRCH",
        "BO",
        None,
        "Jun 20 2022 12:00PM",
        "6/20/2022 10:00",
        "6/21/2022 11:00",
        5,
        "potus",
    ),
    ("CEDAR", "CY", "D", None, "6/21/2022 10:00", "6/21/2022 9:30", 4),
]
JULY_ROWS = [
    (
        None,
        "DEE",
        "E",
        "Jul  4 2022 12:10AM",
        "7/4/2022 0:00",
        "7/4/2022 23:59",
        3,
        "REED",
        "LEE",
    ),
    ("CEDAR", "CY", "D", "junk", "7/5/2022 14:00", "7/5/2022 15:00", 2, *POTUS),
    ("BIRCH", "BO", None, "Jul  6 2022 11:01AM", "7/6/2022 9:00", None, 10, *STONE),
    (
        "NULL",
        "EVE",
        "F",
        "Jul  7 2022 10:00AM",
        "7/7/2022 10:00",
        "7/7/2022 23:20",
        50,
        *STONE,
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def to_csv_lines(visits):
        return (
            make_csv_line(**dict(zip(COLUMNS, visit, strict=False))) for visit in visits
        )

    path = tmp_path_factory.mktemp("releases")
    write_csv(path / "2022.06.csv", *to_csv_lines(JUNE_ROWS))
    write_csv(path / "2022.07.csv", *to_csv_lines(JULY_ROWS), header=TITLE_HEADER)
    return str(path)


@pytest.fixture(scope="module")
def report(spark, folder):
    return jobs.report(spark, folder, preview=0).collect()


@pytest.fixture(scope="module")
def lenient(spark, folder):
    return jobs.lenient_report(spark, folder, preview=0).collect()


def extract_ranking(rows, statistic):
    """Return entries in rank order, each formatted as its non-null names followed by its count."""
    ranked_rows = sorted(
        (row for row in rows if row.statistic == statistic), key=lambda r: int(r.item)
    )
    return [
        " ".join([*filter(None, row[2:7]), str(row["count"])]) for row in ranked_rows
    ]


def bins(rows, statistic, length):
    counts = {int(row.item): row["count"] for row in rows if row.statistic == statistic}
    assert sorted(counts) == list(range(length))
    return {bin_index: count for bin_index, count in counts.items() if count}


def figures(rows, statistic):
    return {row.item: row.figure for row in rows if row.statistic == statistic}


def test_rankings_keep_null_names_and_break_ties_by_name(report):
    expected_visitors = [
        "ANN B ALDER 3",
        "BO BIRCH 3",
        "CY D CEDAR 2",
        "EVE F NULL 1",
        "DEE E 0",
    ]
    expected_visitees = ["KIM STONE 4", "POTUS 3", "potus 1", "1", "LEE REED 0"]
    assert extract_ranking(report, "top_visitors") == expected_visitors
    assert extract_ranking(report, "top_visitees") == expected_visitees
    assert extract_ranking(report, "top_pairs") == [
        "ANN B ALDER POTUS 2",
        "BO BIRCH KIM STONE 2",
        "ANN B ALDER KIM STONE 1",
        "BO BIRCH potus 1",
        "CY D CEDAR POTUS 1",
        "CY D CEDAR 1",
        "EVE F NULL KIM STONE 1",
        "DEE E LEE REED 0",
    ]
    assert extract_ranking(report, "top_visitors_of") == [
        "ANN B ALDER 2",
        "CY D CEDAR 1",
    ]


def test_summaries_are_signed_and_in_seconds(report):
    assert figures(report, "lateness_stats") == {"avg": 1470, "max": 7260, "min": -4800}
    assert figures(report, "duration_stats") == pytest.approx(
        {"avg": 36193.333333, "max": 90000, "min": -1800}
    )
    assert figures(report, "party_size_stats") == {"avg": 47.6, "max": 201, "min": 0}
    assert [row["count"] for row in report if row.statistic == "row_count"] == [10]


def test_histograms_include_both_outer_edges(report):
    assert bins(report, "lateness_histogram", 49) == dict.fromkeys(
        [0, 17, 19, 20, 22, 26, 48], 1
    )
    assert bins(report, "duration_histogram", 99) == {0: 1, 4: 2, 33: 1, 66: 1, 98: 1}
    assert bins(report, "party_size_histogram", 49) == {0: 5, 1: 1, 2: 1, 12: 1, 48: 1}


def test_lenient_rankings_require_complete_names(lenient):
    assert extract_ranking(lenient, "top_visitors") == ["ANN B ALDER 3", "CY D CEDAR 2"]
    assert extract_ranking(lenient, "top_visitees") == ["KIM STONE 4", "LEE REED 1"]
    assert extract_ranking(lenient, "top_pairs") == ["ANN B ALDER KIM STONE 1"]


def test_lenient_histograms_wrap_at_24_hours_and_are_right_closed(lenient):
    assert bins(lenient, "lateness_histogram", 49) == {19: 1, 20: 1, 48: 1}
    assert bins(lenient, "duration_histogram", 49) == {19: 1, 34: 3}
    assert bins(lenient, "party_size_histogram", 49) == {0: 4, 1: 1, 2: 1, 12: 1, 48: 1}


def test_summary_report_breaks_ties_like_standalone_rankings(spark):
    names = [("A", "YEW"), ("B", "ASH"), (None, "ASH")]
    rows = [
        {"first_name": "ANN", "middle_initial": m, "last_name": last}
        for m, last in names
    ]
    result = reports.build_summary_report(
        make_df(spark, TYPED_RECORD_SCHEMA, rows), k=2
    ).collect()
    assert extract_ranking(result, "top_visitors") == ["ANN B ASH 1", "ANN ASH 1"]
    assert extract_ranking(result, "top_pairs") == ["ANN A YEW 1", "ANN B ASH 1"]


def test_scaling_multiplies_every_count(spark, folder):
    rows = jobs.run_scaling_experiment(spark, folder, [3, 1, 3], LENIENT).collect()
    stats_1x, stats_3x = (
        {row[1:] for row in rows if row.multiplier == factor} for factor in (1, 3)
    )
    assert stats_3x == {(*row[:-1], row[-1] * 3) for row in stats_1x}
    assert len(rows) == 2 * len(stats_1x)
    rows_3x = [row for row in rows if row.multiplier == 3]
    assert bins(rows_3x, "duration_histogram", 99) == {4: 9, 32: 3, 65: 3, 98: 3}


def test_scaling_fails_if_replication_loses_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(reports, "replicate", lambda df, _times: df)
    with pytest.raises(RowCountError, match="expected 20 rows, found 10"):
        reports.scaled_suite(load_typed_exports(spark, folder), [2])


def test_scaling_computes_each_replicated_table_once(spark, folder):
    with written_plans() as plans:
        jobs.run_scaling_experiment(spark, folder, [1, 2, 3])
    assert "".join(plans).count("InMemoryTableScan") == 3


@pytest.mark.parametrize("sizes", [[], [3, 3], [None, None, -1, 0, 200, 201]])
def test_scaling_row_count_includes_unbinned_rows(spark, sizes):
    visits_df = make_df(
        spark, TYPED_RECORD_SCHEMA, [{"total_people": size} for size in sizes]
    )
    rows = reports.scaled_suite(visits_df, [1, 3]).collect()
    row_counts = [
        (row.multiplier, row.item, row[-1])
        for row in rows
        if row.statistic == "row_count"
    ]
    assert sorted(row_counts) == [(1, 0, len(sizes)), (3, 0, 3 * len(sizes))]
    bin_indices = [row.item for row in rows if row.statistic == "party_size_histogram"]
    assert sorted(bin_indices) == sorted([*range(49)] * 2)


def test_cli_prints_previews_and_report(spark, folder, capsys):
    main(["report", folder, "--top", "1", "--visitee", "STONE"])
    stdout = capsys.readouterr().out
    assert stdout.index("Jun  1 2022  9:05AM") < stdout.index("2022-06-01 09:05:00")
    (top_visitor_line,) = (
        line for line in stdout.splitlines() if "top_visitors_of" in line
    )
    assert "BIRCH" in top_visitor_line


def test_cli_writes_output_and_fails_if_path_exists(spark, folder, tmp_path):
    args = ["load", folder, "--lenient", "--output", str(tmp_path / "visits")]
    main(args)
    assert spark.read.parquet(args[-1]).filter("last_name IS NULL").count() == 2
    with pytest.raises(Exception, match="already exists"):
        main(args)


@pytest.mark.parametrize(
    ("command", "needs_target", "expected"),
    [
        ("audit", False, "|2022.07.csv|title "),
        ("ingest", True, "|2022.06.csv|6 "),
        ("quarantine", True, "|reason|"),
    ],
)
def test_cli_runs_audit_ingest_and_quarantine(
    spark, folder, tmp_path, capsys, command, needs_target, expected
):
    main([command, folder, *[str(tmp_path / "target")] * needs_target])
    assert expected in capsys.readouterr().out


def test_cli_lists_and_runs_plans(spark, data_root, capsys):
    main(["list"])
    assert "The ten most frequent visitors." in capsys.readouterr().out
    main(["run", "row_count", str(data_root / "sf0.001")])
    assert "1500" in capsys.readouterr().out
