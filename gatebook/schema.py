"""Visit record schema: one row per visitor per appointment, with 27 nullable columns."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps each record column, in file order, to its header in the published CSV files.
UPPER_HEADERS = {
    "last_name": "Last Name",
    "first_name": "First Name",
    "middle_initial": "Middle Initial",
    "uin": "UIN",
    "badge_number": "BDGNBR",
    "access_type": "Access Type",
    "toa": "TOA",
    "poa": "POA",
    "tod": "TOD",
    "pod": "POD",
    "appt_made": "Appointment Made Date",
    "appt_start": "Appointment Start Date",
    "appt_end": "Appointment End Date",
    "appt_cancel": "Appointment Cancel Date",
    "total_people": "Total People",
    "last_updated_by": "Last Updated By",
    "post": "POST",
    "last_entry": "Last Entry Date",
    "terminal_suffix": "Terminal Suffix",
    "visitee_last_name": "Visitee Last Name",
    "visitee_first_name": "Visitee First Name",
    "meeting_location": "Meeting Location",
    "meeting_room": "Meeting Room",
    "caller_last_name": "Caller Last Name",
    "caller_first_name": "Caller First Name",
    "caller_room": "CALLER_ROOM",
    "release_date": "RELEASEDATE",
}
# Some releases use title case for the last two headers.
TITLE_HEADERS = UPPER_HEADERS | {
    "caller_room": "Caller Room",
    "release_date": "Release Date",
}

RECORD_COLUMNS = tuple(UPPER_HEADERS)
SLASH_TIME_COLUMNS = (
    "appt_made",
    "appt_start",
    "appt_end",
    "appt_cancel",
    "last_entry",
)
TIME_COLUMNS = ("toa", *SLASH_TIME_COLUMNS)

# The log has no person ID: people are identified by exact name, and appointments by ``uin``.
VISITOR = ("first_name", "middle_initial", "last_name")
VISITEE = ("visitee_first_name", "visitee_last_name")
CALLER = ("caller_first_name", "caller_last_name")
RECORD_KEY = ("uin", "last_name", "first_name", "middle_initial")
# When a record has multiple amendments, the one that sorts last by these columns takes precedence.
AMENDMENT_ORDER = ("issued_at", "amendment_id")


def _build_record_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in RECORD_COLUMNS]
    )


TEXT_RECORD_SCHEMA = _build_record_schema()
RAW_RECORD_SCHEMA = _build_record_schema(total_people=IntegerType())
TYPED_RECORD_SCHEMA = _build_record_schema(
    total_people=IntegerType(), **dict.fromkeys(TIME_COLUMNS, TimestampNTZType())
)
