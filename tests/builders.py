"""Builders for small test datasets. All names, timestamps and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatebook.schema import (
    RECORD_COLUMNS,
    SLASH_TIME_COLUMNS,
    TITLE_HEADERS,
    UPPER_HEADERS,
)
from gatebook.sources import tables

SCHEMAS = {
    "visit_log": tables.VISIT_LOG_SCHEMA,
    "visit_feed": tables.VISIT_FEED_SCHEMA,
    "visit_amendments": tables.VISIT_AMENDMENTS_SCHEMA,
    "export_lines": tables.EXPORT_LINES_SCHEMA,
    "drifted_export_lines": tables.EXPORT_LINES_SCHEMA,
    "badge_loans": tables.BADGE_LOANS_SCHEMA,
    "monthly_releases": tables.MONTHLY_RELEASES_SCHEMA,
}
UPPER_HEADER = ",".join(UPPER_HEADERS.values())
TITLE_HEADER = ",".join(TITLE_HEADERS.values())


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows: Iterable) -> Path:
    """Write every source table to ``folder`` as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def make_csv_line(quoting: int = csv.QUOTE_MINIMAL, **record: object) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator="")
    writer.writerow(record.get(name) for name in RECORD_COLUMNS)
    return buffer.getvalue()


def write_csv(path: Path, *lines: str, header: str = UPPER_HEADER) -> None:
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")


def slash_text(time: datetime) -> str:
    return f"{time.month}/{time.day}/{time.year:04d} {time.hour}:{time.minute:02d}"


def gate_text(time: datetime) -> str:
    return (
        f"{time:%b} {time.day:2d} {time.year:04d} {time.hour % 12 or 12:2d}:{time:%M%p}"
    )


class EdgeCaseTables:
    """Small tables with nulls, duplicates, ties, skewed keys, boundary values and malformed text."""

    LAST_NAMES = (
        *(
            "ALDER",
            "ALDEN",
            "ALDE",
            "BALDER",
            "alder ",
            " Alder",
            "VAN  OAK",
            "VAN OAK",
            "OAK, JR",
        ),
        *("RÉE", "RE\u0301E", "rée", "𠮷川", "吉川", "Ａ", "A", "B", 'O"B'),
        *("NULL", "", " ", None),
    )
    VISITEES = (
        *[(None, "POTUS")] * 5,
        *(
            ("JO", "POTUS"),
            (None, "potus"),
            (None, None),
            ("KIM", None),
            ("KIM", "STONE"),
        ),
        *(
            (None, "STONE"),
            ("", "STONE"),
            ("N/A", "REED"),
            ("ANN", "ALDER"),
            ("LEE", "REED"),
        ),
    )
    ROOMS = ("2, EAST", 'THE "OAK", WEST', "A\\", "#4", "x, " * 2000, None)
    BAD_SLASH_TIMES = (
        "junk",
        "",
        "NULL",
        "2/30/2023 9:00",
        "6/1/22 9:00",
        " 6/1/2022 9:00",
        None,
    )
    BAD_GATE_TIMES = (
        "N/A",
        "Mar   12   2023   1:5PM",
        "Mar 12 2023 13:30PM",
        "3/12/2023 9:00",
    )
    OTHER_TIMES = (
        *(
            "3/12/2023 2:30:59",
            "3/12/2023 2:30:60",
            "2/29/00 0:00",
            "2/29/99 0:00",
            "3/12/23 2:30",
        ),
        *(
            "2023-03-12 02:30:00",
            "2023-3-12 02:30:00",
            "2023-03-12 24:00:00",
            "2023-03-12",
        ),
    )
    # DST transitions in New York: 2:30 does not exist on 2023-03-12; 1:30 repeats on 2022-11-06.
    DAYS = (
        "2022-11-06",
        "2022-12-31",
        "2023-02-12",
        "2023-03-11",
        "2023-03-12",
        "2023-04-09",
    )

    def __init__(self, seed: int = 7) -> None:
        self._random = random.Random(seed)

    def write(self, folder: Path) -> Path:
        log = [
            self._raw() | {"release_id": self._pick(1, 2, 3, 99)} for _ in range(450)
        ]
        log += [
            self._pick(*log) | {"release_id": self._pick(1, 2, 3)} for _ in range(40)
        ]
        log += [log[0]] * 60 + self._side_circles()
        return write_tables(
            folder,
            visit_log=log,
            visit_feed=self._resent(
                [self._message(message_id) for message_id in range(300)]
            ),
            visit_amendments=self._resent(
                [self._amendment(i, log) for i in range(150)]
            ),
            export_lines=self._lines(),
            monthly_releases=[
                (1, date(2022, 12, 1), date(2023, 8, 31), "https://logs.example/1"),
                (2, date(2023, 3, 1), date(2023, 6, 30), "https://logs.example/2"),
                (3, date(2023, 3, 1), date(2023, 7, 31), "https://logs.example/3"),
                (4, date(2023, 4, 1), date(2023, 7, 31), "https://logs.example/4"),
            ],
            drifted_export_lines=self._drifted_lines(),
            badge_loans=self._resent([self._loan() for _ in range(150)]),
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _after(self, start: datetime, *minutes: int | None) -> datetime | None:
        offset = self._pick(*minutes)
        return None if offset is None else start + timedelta(minutes=offset)

    def _typed(self) -> dict:
        start = self._after(
            datetime.fromisoformat(self._pick(*self.DAYS)), 0, 90, 150, 720, 1410
        )
        given_names = (self._pick("ANN", "ann", None), self._pick("B", None))
        visitor = (*given_names, self._pick(*self.LAST_NAMES))
        first_name, middle_initial, last_name = self._pick(
            visitor, visitor, ("BO", None, "BIRCH")
        )
        visitee_first_name, visitee_last_name = self._pick(*self.VISITEES)
        return {
            "first_name": first_name,
            "middle_initial": middle_initial,
            "last_name": last_name,
            "uin": self._pick(
                *["U0"] * 6, None, "", "u0", *(f"U{n}" for n in range(1, 12))
            ),
            "badge_number": self._pick(
                "00123", "12.0", "1e3", "12d", "LOST", "N/A", None
            ),
            "access_type": self._pick("GV", "GR", None),
            "toa": self._after(
                start, None, None, -1450, -81, -80, -10, 0, 15, 30, 46, 120, 121
            ),
            "poa": self._pick("N01", "n01", None),
            "appt_made": self._after(
                start, None, 30, 0, -59, -60, -1440, -129_600, -129_601
            ),
            "appt_start": self._pick(*[start] * 12, None),
            "appt_end": self._after(
                start, None, -30, 0, 30, 60, 400, 800, 1200, 1500, 4 * 10**9
            ),
            "appt_cancel": self._after(start, *[None] * 8, -600),
            "total_people": self._pick(
                None, -3, 0, 1, 2, 4, 5, 10, 200, 201, 2**31 - 1, -(2**31)
            ),
            "last_entry": self._after(start, None, -60, -(10**9)),
            "visitee_first_name": visitee_first_name,
            "visitee_last_name": visitee_last_name,
            "meeting_location": self._pick("MAIN", "MAIN", "ANNEX", None),
            "meeting_room": self._pick(*self.ROOMS),
            "caller_last_name": self._pick("FERN", "MOSS", None),
        }

    def _raw(self) -> dict:
        record = self._typed()
        for name in SLASH_TIME_COLUMNS:
            text = record[name] and slash_text(record[name])
            record[name] = self._pick(*[text] * 20, self._pick(*self.BAD_SLASH_TIMES))
        text = record["toa"] and gate_text(record["toa"])
        return record | {
            "toa": self._pick(*[text] * 10, self._pick(*self.BAD_GATE_TIMES))
        }

    def _side_circles(self) -> list[dict]:
        """Return visits forming a path from POTUS and two components disconnected from it."""
        edges = [
            ("C1", "POTUS"),
            ("C1", "H1"),
            ("C2", "H1"),
            ("C2", "H2"),
            ("C3", "H2"),
        ]
        edges += [("D1", "H8"), ("D1", "H9"), ("D2", "H9"), ("D3", "H9"), ("D3", "H9")]
        edges += [("E1", "H7")]
        return [
            {"release_id": 1, "last_name": a, "visitee_last_name": b} for a, b in edges
        ]

    def _message(self, message_id: int) -> dict:
        record = self._typed()
        if record["toa"]:
            record["toa"] += timedelta(microseconds=self._pick(0, 0, 0, 1, -1))
        delay = timedelta(hours=self._pick(0, 1, 50), microseconds=self._pick(0, 1))
        sent_at = (record["toa"] or datetime(2023, 6, 1)) + delay
        return record | {"message_id": message_id, "sent_at": sent_at}

    def _amendment(self, amendment_id: int, log: list[dict]) -> dict:
        record = self._raw()
        target = self._pick(record, log[0], log[1], self._pick(*log))
        key = {name: target.get(name) for name in RECORD_COLUMNS[:4]}
        return (
            record
            | key
            | {
                "amendment_id": amendment_id,
                "issued_at": datetime(2023, 7, self._pick(6, 13, 20), 18),
                "withdrawn": self._pick(True, False, False, None),
            }
        )

    def _loan(self) -> dict:
        return self._raw() | {"tod": self._raw()["toa"]}

    def _drifted_lines(self) -> list[tuple]:
        """Return a file's lines with reversed columns, a duplicate column and mixed time formats."""
        headers = [*reversed(UPPER_HEADERS.values()), "last_name", '"a, b"']
        lines = ["", "\ufeff" + ",".join(headers)]
        for _ in range(60):
            record = self._raw() | {
                self._pick("toa", "appt_made"): self._pick(*self.OTHER_TIMES)
            }
            values = [record.get(name) for name in reversed(RECORD_COLUMNS)]
            lines.append(
                make_csv_line(**dict(zip(RECORD_COLUMNS, values, strict=True)))
                + ",SECOND"
            )
        return [
            ("2023.01.csv", line_no, 1, line)
            for line_no, line in enumerate(lines, start=1)
        ]

    def _resent(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=30) + [rows[0]] * 40
        return self._random.sample(rows, len(rows))

    def _record_lines(self, count: int, quoting: int = csv.QUOTE_MINIMAL) -> list[str]:
        lines = ["", "   ", "\t", ",,", "," * 26, "ELM,CY", UPPER_HEADER]
        for _ in range(count):
            record = self._raw()
            size = self._pick(
                *[record["total_people"]] * 12, "3.0", "+7", " 3", "1,200", 2**31
            )
            line = make_csv_line(quoting, **record | {"total_people": size})
            lines.append(self._pick(*[line] * 12, f"{line},MORE", f",{line}"))
        return self._random.sample(lines, len(lines))

    def _lines(self) -> list[tuple]:
        quoted_header = make_csv_line(csv.QUOTE_ALL, **TITLE_HEADERS)
        swapped_header = UPPER_HEADER.replace(
            "Last Name,First Name", "first name,last name", 1
        )
        files = {
            ("2022.12.csv", 1): [UPPER_HEADER, *self._record_lines(120)],
            ("2023.03 (1+1=100%) é.csv", 2): [
                "\ufeff" + TITLE_HEADER,
                *self._record_lines(30),
            ],
            ("2023.03[b].csv", 3): [
                "",
                " ",
                quoted_header,
                *self._record_lines(30, csv.QUOTE_ALL),
            ],
            ("_2023.05:late.csv.gz", 99): [
                swapped_header + ",Note",
                *self._record_lines(20),
            ],
            ("2023.04-header.csv", 4): ["Last Name,First Name"],
            ("2023.04-tab.csv", 4): ["\t", "FIRST,r", "SECOND,r"],
            ("2023.04-blank.csv", 4): ["", "  "],
        }
        rows = [
            (file_name, line_no, release_id, line)
            for (file_name, release_id), lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]
        return self._random.sample(rows, len(rows))
