"""The typed log, partitioned by appointment month so analyses can skip parsing and prune months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import DateType, StructField, StructType

from gatebook.functions.measures import appt_month
from gatebook.schema import TYPED_RECORD_SCHEMA
from gatebook.sinks.partitioned_table import PartitionedTable
from gatebook.sources.tables import VISIT_LOG_SCHEMA

_SCHEMA = StructType(
    [
        VISIT_LOG_SCHEMA["release_id"],
        *TYPED_RECORD_SCHEMA,
        StructField("appt_month", DateType()),
    ]
)


class MonthlyTable(PartitionedTable):
    """A table with one ``appt_month=<date>`` partition per month, and one for undated rows.

    Publishing overwrites whole partitions, so rerunning after a failure neither loses nor
    duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _SCHEMA, "appt_month")

    def publish(self, visits_df: DataFrame) -> None:
        """Overwrite the months present in ``visits_df``, leaving other partitions unchanged."""
        self.replace(visits_df.select("*", appt_month()))

    def publish_month(self, visits_df: DataFrame, month: date | None) -> None:
        """Overwrite one month with its rows in ``visits_df``, if any. ``None`` selects undated rows."""
        month_start = month and date(month.year, month.month, 1)
        month_df = visits_df.filter(
            appt_month().eqNullSafe(lit(month_start).cast("date"))
        )
        self.replace(month_df.select("*", appt_month()), month_start)

    def summary(self) -> DataFrame:
        """Return record, arrival and release counts and the start time range for each month."""
        by_month = self.read().groupBy("appt_month")
        return by_month.agg(
            count("*").alias("records"),
            count("toa").alias("arrivals"),
            count_distinct("release_id").alias("releases"),
            F.min("appt_start").alias("first_start"),
            F.max("appt_start").alias("last_start"),
        )
