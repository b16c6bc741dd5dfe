import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from gatebook.functions import times
from tests.builders import make_df, gate_text, slash_text
from tests.comparison import collect_rows

# Synthetic inputs, many intentionally malformed, mapped to their expected parsed timestamps.
SLASH_FORMAT_CASES = {
    "6/1/2022 9:00": "2022-06-01 09:00",
    "06/01/2022 09:05": "2022-06-01 09:05",
    "2/29/2024 23:59": "2024-02-29 23:59",
    "3/12/2023 2:30": "2023-03-12 02:30",
    "1/1/0001 0:00": "0001-01-01 00:00",
    "2/29/2023 9:00": None,
    "13/1/2022 9:00": None,
    "6/1/2022 24:00": None,
    "6/1/2022 9:60": None,
    "6/1/2022 9:5": None,
    "6/1/2022 9:00:00": None,
    "6/1/2022": None,
    "6/1/22 9:00": None,
    "6/1/0000 9:00": None,
    "006/1/2022 9:00": None,
    " 6/1/2022 9:00": None,
    "6/1/2022 9:00\n": None,
    "2022-06-01 09:00": None,
    "٦/1/2022 9:00": None,
    "": None,
}
GATE_AND_LOOSE_FORMAT_CASES = {
    "Jun  1 2022  9:05AM": ("2022-06-01 09:05", "2022-06-01 09:05"),
    "JUN 01 2022 09:05am": ("2022-06-01 09:05", "2022-06-01 09:05"),
    "Jun 15 2022  1:30PM": ("2022-06-15 13:30", "2022-06-15 01:30"),
    "Jun 15 2022 12:10AM": ("2022-06-15 00:10", "2022-06-15 12:10"),
    "Dec 12 2012 12:12pm": ("2012-12-12 12:12", "2012-12-12 12:12"),
    "Mar 12 2023  2:30AM": ("2023-03-12 02:30", "2023-03-12 02:30"),
    "Jun 15 2022 13:30PM": (None, "2022-06-15 13:30"),
    "Jun 15 2022  0:30AM": (None, "2022-06-15 00:30"),
    "Jun   1\t2022 9:5AM": (None, "2022-06-01 09:05"),
    "Jun 31 2022  9:05AM": (None, None),
    "Jux  1 2022  9:05AM": (None, None),
    "June 1 2022  9:05AM": (None, None),
    "Jun  1 2022  9:05": (None, None),
    "Jun  1 2022  9:05AM ": (None, None),
    "6/1/2022 9:05": (None, None),
    "-- ": (None, None),
    "--": (None, None),
    "-": (None, None),
    "": (None, None),
}


def read(spark, parser, texts):
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    return dict(collect_rows(df.select("text", parser("text"))))


def parse_expected_times(cases):
    return {
        text: iso_time and datetime.fromisoformat(iso_time)
        for text, iso_time in cases.items()
    }


def test_parses_slash_format(spark):
    assert read(spark, times.slash_time, SLASH_FORMAT_CASES) == parse_expected_times(
        SLASH_FORMAT_CASES
    )


@pytest.mark.parametrize(
    ("parser", "position"), [(times.gate_time, 0), (times.loose_time, 1)]
)
def test_parses_arrival_time_formats(spark, parser, position):
    expected = {
        text: results[position] for text, results in GATE_AND_LOOSE_FORMAT_CASES.items()
    }
    assert read(spark, parser, expected) == parse_expected_times(expected)


@pytest.mark.parametrize(
    ("parser", "render", "shape", "pattern"),
    [
        (times.slash_time, slash_text, r"\d+/\d+/\d+ \d+:\d\d", "%m/%d/%Y %H:%M"),
        (
            times.gate_time,
            gate_text,
            r"\w+  ?\d+ \d+  ?\d+:\d\d\D+",
            "%b %d %Y %I:%M%p",
        ),
        (times.loose_time, gate_text, r".*", "%b %d %Y %H:%M%p"),
    ],
)
def test_parsers_match_strptime_on_fuzzed_input(spark, parser, render, shape, pattern):
    def parse_with_strptime(text):
        try:
            return (
                datetime.strptime(text, pattern) if re.fullmatch(shape, text) else None
            )
        except ValueError:
            return None

    rng, texts = random.Random(1), set()
    for _ in range(3000):
        text = render(
            datetime(2022, 1, 1) + timedelta(minutes=rng.randrange(2_000_000))
        )
        index = rng.randrange(len(text) + 1)
        noise = rng.choice([*"0123 /:-+PZ", ""])
        texts |= {text, text[:index] + noise + text[index + rng.randrange(2) :]}
    assert read(spark, parser, texts) == {
        text: parse_with_strptime(text) for text in texts
    }


def test_time_differences_use_wall_clock_time(spark):
    start = datetime(2023, 3, 12, 1, 30)
    offset_minutes = [120, -10, 1500, -1440, 0.5]
    rows = [(start, start + timedelta(minutes=offset)) for offset in offset_minutes]
    start_col, end_col = col("a"), col("b")
    result_df = make_df(spark, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", rows).select(
        times.seconds_between(start_col, end_col),
        times.minutes_between(start_col, end_col),
        times.minutes_between(start_col, end_col, wrap_day=True).cast("string"),
        times.epoch_seconds(start_col),
    )
    assert collect_rows(result_df) == [
        (m * 60, m, str(m % 1440.0), 1_678_584_600) for m in offset_minutes
    ]
