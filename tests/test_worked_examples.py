"""Tests that run plans on a small synthetic dataset and compare with hand-computed results."""

from datetime import date, datetime

import pytest

from gatebook.plans.catalog import all_plans
from tests.builders import TITLE_HEADER, UPPER_HEADER, make_csv_line, write_tables
from tests.comparison import assert_same_rows

JUNE, JULY, AUGUST = (date(2022, month, 1) for month in (6, 7, 8))
ALDER = {"first_name": "ANN", "last_name": "ALDER"}
ALDER_NAME_VARIANT = {"first_name": "ann ", "middle_initial": "", "last_name": "alder"}
BIRCH = {"last_name": "BIRCH"}
STONE = {"visitee_first_name": "KIM", "visitee_last_name": "STONE"}
REED = {"visitee_last_name": "REED"}
MEETING = {
    "release_id": 1,
    "uin": "U1",
    "appt_start": "6/1/2022 9:00",
    "meeting_location": "MAIN",
}


def june(hour: int, minute: int = 0, day: int = 1) -> datetime:
    return datetime(2022, 6, day, hour, minute)


def july(hour: int, minute: int = 0) -> datetime:
    return datetime(2022, 7, 1, hour, minute)


def row(*base_rows: dict, **overrides: object) -> dict:
    return {
        name: value
        for fields in (*base_rows, overrides)
        for name, value in fields.items()
    }


def make_stay(toa: str, tod: str | None, badge: str = "7") -> dict:
    timestamps = {
        "toa": f"Jun  1 2022 {toa:>7}",
        "tod": tod and f"Jun  1 2022 {tod:>7}",
    }
    return {"poa": "N1", "badge_number": badge, **timestamps}


def files(**lines_by_file: list[str]) -> list[tuple]:
    return [
        (name, n, 1, text)
        for name in lines_by_file
        for n, text in enumerate(lines_by_file[name], start=1)
    ]


DUPLICATED_VISIT = row(
    MEETING, ALDER, STONE, make_stay("9:05AM", "10:05AM"), total_people=3
)
AFTERNOON_VISIT = row(
    appt_start="7/1/2022 13:00", toa="Jul  1 2022  1:30PM", tod="Jul 1 2022 1:30PM"
)
AFTERNOON_VISIT |= {"release_id": 1, "uin": "U2"}
FRIDAY_VISIT = row(MEETING, release_id=2, uin="U3", appt_start="6/3/2022 9:00")
LOG = [
    DUPLICATED_VISIT,
    row(DUPLICATED_VISIT, release_id=2),
    row(MEETING, BIRCH, STONE, make_stay("8:50AM", "8:00AM"), total_people=4),
    row(MEETING, BIRCH, REED, last_entry="6/2/2022 1:00", appt_cancel="5/30/2022 9:00"),
    row(ALDER, REED, AFTERNOON_VISIT, appt_cancel="6/30/2022 9:00", total_people=0),
    row(ALDER_NAME_VARIANT, release_id=2, appt_start="junk", toa="NULL"),
    row(FRIDAY_VISIT, STONE, toa="Jun 3 2022 13:00PM"),
    row(ALDER_NAME_VARIANT, REED, release_id=2, appt_start="7/1/2022 9:00", toa="N/A"),
]
AMENDMENTS = [
    row(
        DUPLICATED_VISIT, amendment_id=5, issued_at=july(1), total_people=None, poa="N2"
    ),
    row(DUPLICATED_VISIT, amendment_id=2, issued_at=july(2), withdrawn=True),
    *[row(DUPLICATED_VISIT, amendment_id=3, issued_at=july(2), withdrawn=False)] * 2,
    row(LOG[2], amendment_id=4, issued_at=july(1)),
    row(amendment_id=6, issued_at=july(1), uin="U9", withdrawn=True),
    row(ALDER, amendment_id=7, issued_at=july(1)),
]
FEED = [
    row(ALDER, message_id=1, toa=july(9)),
    *[row(ALDER_NAME_VARIANT, message_id=2, toa=july(11))] * 2,
    row(ALDER_NAME_VARIANT, message_id=3, toa=july(10)),
    row(message_id=4, last_name="CEDAR"),
    row(message_id=5, toa=july(9)),
]
LOANS = [
    row(make_stay("10:05AM", "11:00AM"), last_name="CEDAR"),
    row(make_stay("9:30AM", "9:40AM"), ALDER),
    row(make_stay("9:30AM", None, badge="07"), last_name="CEDAR"),
    *(
        row(make_stay("9:30AM", None, badge="LOST"), last_name=name)
        for name in ("ELM", "FIR")
    ),
]
EXPORTS = files(
    month_1=[" ", "\ufeff" + TITLE_HEADER, make_csv_line(total_people=0), "\t", ""],
    month_2=[
        UPPER_HEADER + ",Note",
        make_csv_line(total_people=0),
        *[make_csv_line(total_people=200)] * 3,
    ],
    month_3=[""],
)
DRIFTED_EXPORTS = files(
    drifted=[
        "TOA,Note,appointment_start_date,Last Entry Date,total people",
        "6/1/22 9:05,x,2022-06-01 09:00:00,2/30/2022 9:00,3000000000",
        "N/A,x,6/1/2022 9:00,6/1/2022 9:00:30,3.0",
    ]
)

# Maps each plan name to (SQL predicate selecting the rows to check, expected rows).
EXPECTED = {
    "export_header_audit": (
        "true",
        [
            ("month_1", "title", 27, None, 2, 1),
            ("month_2", "other", 28, 28, 4, 0),
            ("month_3", "other", 0, 1, 0, 0),
        ],
    ),
    "timestamp_parse_audit": (
        "time_column IN ('toa', 'appt_start', 'appt_end')",
        [
            (1, "toa", 1, 3, 0, june(8, 50), july(13, 30)),
            (2, "toa", 0, 1, 3, june(9, 5), june(9, 5)),
            (1, "appt_start", 0, 4, 0, june(9), july(13)),
            (2, "appt_start", 0, 3, 1, june(9), july(9)),
            *((release, "appt_end", 4, 0, 0, None, None) for release in (1, 2)),
        ],
    ),
    "lateness_convention_gap": (
        "true",
        [
            ("same", 2, 5.0, 5.0),
            ("day_wrap", 1, -10.0, 1430.0),
            ("meridiem", 1, 30.0, 750.0),
            ("loose_only", 1, None, 240.0),
            ("unreadable", 1, None, None),
        ],
    ),
    "column_profile": (
        "column_name IN ('toa', 'total_people', 'appt_cancel', 'pod')",
        [
            ("toa", 1, 2, 6, 19, "Jun  1 2022  9:05AM", 2),
            ("total_people", 4, 0, 3, 1, "3", 2),
            ("appt_cancel", 6, 0, 2, 14, "5/30/2022 9:00", 1),
            ("pod", 8, 0, 0, None, None, 0),
        ],
    ),
    "log_headcount": ("true", [(8, 7, 3, 2, 2, 3)]),
    "release_coverage": (
        "true",
        [
            (1, JUNE, 4, 3, 0, 1, 0, 4),
            (2, JULY, 4, 1, 2, 0, 1, 3),
            (3, AUGUST, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "latest_visit_records": (
        "true",
        [
            ("U1", "ALDER", "ANN", None, None, june(9, 5), june(9), None, 3, 2),
            ("U1", "BIRCH", None, None, june(1, day=2), None, june(9), None, None, 2),
            ("U2", "ALDER", "ANN", None, None, july(13, 30), july(13), None, 0, 1),
            ("U3", None, None, None, None, None, june(9, day=3), None, None, 1),
        ],
    ),
    "appointment_roster": (
        "true",
        [
            ("U1", 4, 2, 2, 4, 2, june(9), june(8, 50), june(9, 5), False),
            ("U2", 1, 1, 1, 0, -1, july(13), july(13, 30), july(13, 30), True),
            ("U3", 1, 0, 0, None, None, june(9, day=3), None, None, False),
        ],
    ),
    "amendment_history": (
        "true",
        [
            (5, "U1", "ALDER", "ANN", None, 1, july(1), july(2), False, False),
            (2, "U1", "ALDER", "ANN", None, 2, july(2), july(2), True, False),
            (3, "U1", "ALDER", "ANN", None, 3, july(2), None, False, True),
            (4, "U1", "BIRCH", None, None, 1, july(1), None, False, True),
            (6, "U9", None, None, None, 1, july(1), None, True, False),
        ],
    ),
    "amendment_change_feed": (
        "amendment_id != 4",
        [
            (
                5,
                july(1),
                "U1",
                "ALDER",
                "ANN",
                None,
                2,
                "update",
                ["poa", "total_people"],
            ),
            (2, july(2), "U1", "ALDER", "ANN", None, 1, "delete", []),
            (3, july(2), "U1", "ALDER", "ANN", None, 0, "insert", []),
            (6, july(1), "U9", None, None, None, 0, "none", []),
        ],
    ),
    "top_visitors_normalized": (
        "true",
        [("ANN", "ALDER", None, 5, 2), (None, "BIRCH", None, 2, 1)],
    ),
    "monthly_top_visitees": (
        "true",
        [
            (JUNE, 1, "KIM", "STONE", 3, 0.75, None),
            (JUNE, 2, None, "REED", 1, 0.25, None),
            (JULY, 1, None, "REED", 2, 1.0, 2),
        ],
    ),
    "attendance_rollup": (
        "true",
        [
            ("both", JUNE, "MAIN", 5, 3, 1, 1, 0.25),
            ("month", JUNE, None, 5, 3, 1, 1, 0.25),
            ("location", None, "MAIN", 5, 3, 1, 1, 0.25),
            *((level, JULY, None, 2, 1, 0, 1, 0.5) for level in ("both", "month")),
            *((level, None, None, 1, 0, 0, 1, 1.0) for level in ("both", "month")),
            ("location", None, None, 3, 1, 0, 2, 2 / 3),
            ("total", None, None, 8, 4, 1, 3, 3 / 7),
        ],
    ),
    "arrivals_by_weekday_hour": (
        "arrival_hour = 23 OR mon + tue + wed + thu + fri + sat + sun > 0",
        [
            ("N1", 8, 0, 0, 1, 0, 0, 0, 0),
            ("N1", 9, 0, 0, 2, 0, 0, 0, 0),
            (None, 13, 0, 0, 0, 0, 1, 0, 0),
            *((gate, 23, 0, 0, 0, 0, 0, 0, 0) for gate in ("N1", None)),
        ],
    ),
    "daily_traffic_trend": (
        "day(appt_day) IN (1, 3, 7, 8, 28, 29)",
        [
            (JUNE, 4, 3, 4.0, 2),
            (date(2022, 6, 3), 1, 0, 5 / 3, 2),
            (date(2022, 6, 7), 0, 0, 5 / 7, 2),
            (date(2022, 6, 8), 0, 0, 1 / 7, 2),
            (date(2022, 6, 28), 0, 0, 0.0, 2),
            (date(2022, 6, 29), 0, 0, 0.0, 0),
            (JULY, 2, 1, 2 / 7, 2),
        ],
    ),
    "visitor_profiles": (
        "true",
        [
            ("ANN", None, "ALDER", 3, 3, june(9), july(13), 30, 2, "KIM", "STONE"),
            (None, None, "BIRCH", 2, 1, june(9), june(9), None, 2, "KIM", "STONE"),
            ("ann ", "", "alder", 2, 0, july(9), july(9), None, 1, None, "REED"),
        ],
    ),
    "visitor_retention": ("true", [(JUNE, 0, 2, 2, 1.0), (JUNE, 1, 1, 2, 0.5)]),
    "stay_length_by_location": (
        "true",
        [("MAIN", 2, 60.0, 60.0, 60.0), (None, 1, 0.0, 0.0, 0.0)],
    ),
    "stream_first_time_visitors": ("true", [("ann ", "", "alder", july(10), 2)]),
    "badge_conflicts": (
        "true",
        [
            ("7", "ANN", None, "ALDER", june(9, 5), june(10, 5), 1),
            ("7", "ANN", None, "ALDER", june(9, 30), june(9, 40), 1),
            ("7", None, None, "BIRCH", june(8, 50), june(0, day=2), 3),
            ("7", None, None, "CEDAR", june(10, 5), june(11), 1),
        ],
    ),
    "release_distribution_drift": (
        "measure = 'party_size' AND count > 0",
        [
            ("month_1", "party_size", 0, 0.0, 200 / 49, 1, 0, None),
            ("month_2", "party_size", 0, 0.0, 200 / 49, 1, 1, 0.75),
            ("month_2", "party_size", 48, 200 * 48 / 49, 200.0, 3, 0, 0.75),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        visit_log=LOG,
        visit_amendments=AMENDMENTS,
        visit_feed=[row(message, sent_at=july(12)) for message in FEED],
        badge_loans=LOANS,
        export_lines=EXPORTS,
        drifted_export_lines=DRIFTED_EXPORTS,
        monthly_releases=[
            (n, month, AUGUST, "") for n, month in enumerate((JUNE, JULY, AUGUST), 1)
        ],
    )
    return str(tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(spark, data_dir, name):
    predicate, expected = EXPECTED[name]
    assert_same_rows(all_plans()[name](spark, data_dir).filter(predicate), expected)


def test_conform_exports_parses_alternate_timestamp_formats(spark, data_dir):
    conformed_df = all_plans()["conform_exports"](spark, data_dir).filter(
        "file_name = 'drifted'"
    )
    timestamp_cols = ("toa", "appt_start", "last_entry")
    assert_same_rows(
        conformed_df.select(*timestamp_cols, "total_people", "recovered", "unreadable"),
        [
            (june(9, 5), june(9), None, 3_000_000_000, 2, 1),
            (None, june(9), june(9).replace(second=30), None, 1, 0),
        ],
    )
