"""Parsing and aggregation settings for the visitor log, with two presets.

``STANDARD`` reads the data as is. ``LENIENT`` reproduces results computed with dataframe-library
defaults, quirks included, so that they can be verified and extended. Override individual settings
with ``dataclasses.replace``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from gatebook.functions.bins import ClosedSide
from gatebook.functions.text import NA_VALUES
from gatebook.schema import RECORD_COLUMNS, TIME_COLUMNS


@dataclass(frozen=True)
class Convention:
    """Settings that control how records are parsed and aggregated.

    Attributes:
        missing_words: Strings that are parsed as null.
        unescape_quotes: Parse ``"A ""B"" C"`` as ``A "B" C`` instead of keeping it CSV-escaped.
        numeric_badges: Parse badge numbers as numbers, which drops leading zeros.
        ignore_meridiem: Ignore AM/PM when parsing arrival times, so 1:30PM becomes 01:30.
        complete_names: Rank only rows with no null name columns, and count rows instead of visitors.
        wrap_day: Compute time differences modulo one day, so ten minutes early is 1430.
        closed: The side on which histogram bins are closed.
        time_forms: Per-column timestamp formats to try, in order, instead of the default. Each is
            a name from ``functions.times.NAMED_TIME_PARSERS`` or a Spark datetime pattern.
        types: Spark type overrides for non-timestamp columns, such as ``bigint``. Values that
            cannot be cast become null.
    """

    missing_words: tuple[str, ...] = ()
    unescape_quotes: bool = False
    numeric_badges: bool = False
    ignore_meridiem: bool = False
    complete_names: bool = False
    wrap_day: bool = False
    closed: ClosedSide = "left"
    time_forms: Mapping[str, Sequence[str]] = field(default_factory=dict, hash=False)
    types: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if unknown := set(self.time_forms) - set(TIME_COLUMNS):
            raise ValueError(f"not time columns: {sorted(unknown)}")
        if unknown := set(self.types) - (set(RECORD_COLUMNS) - set(TIME_COLUMNS)):
            raise ValueError(f"not columns whose type can be chosen: {sorted(unknown)}")


STANDARD = Convention()
LENIENT = Convention(
    missing_words=NA_VALUES,
    unescape_quotes=True,
    numeric_badges=True,
    ignore_meridiem=True,
    complete_names=True,
    wrap_day=True,
    closed="right",
)
