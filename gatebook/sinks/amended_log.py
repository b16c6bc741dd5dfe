"""The stored visit log, with post-release amendments merged on read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from gatebook.analyses.amendments import get_latest_amendments
from gatebook.folders import HadoopFolder
from gatebook.operators.bucketed import BucketedTable
from gatebook.operators.rows import union_by_name
from gatebook.schema import AMENDMENT_ORDER, RECORD_COLUMNS, RECORD_KEY
from gatebook.sinks.keyed_table import KeyedTable
from gatebook.sources.tables import VISIT_AMENDMENTS_SCHEMA, VISIT_LOG_SCHEMA


class AmendedLog:
    """A merge-on-read table of the raw log in ``<path>/released`` and changes in ``<path>/amended``.

    Released rows are written once, bucketed by record key, and are never shuffled or rewritten.
    The latest amendment to each record takes precedence and withdrawals are kept as tombstones,
    so applying amendments is idempotent and order-independent. Invalid amendments are stored in
    ``<path>/rejected``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._released = HadoopFolder(spark, f"{path}/released")
        self._amended = KeyedTable(
            spark,
            f"{path}/amended",
            VISIT_AMENDMENTS_SCHEMA,
            RECORD_KEY,
            greatest=AMENDMENT_ORDER,
        )
        self._rejected = KeyedTable(
            spark, f"{path}/rejected", VISIT_AMENDMENTS_SCHEMA, ["amendment_id"]
        )

    def initialize(self, df: DataFrame) -> None:
        """Write the released log, unless a previous run has already written it."""
        self._released.build_once(
            lambda path: BucketedTable.write(df.to(VISIT_LOG_SCHEMA), path, RECORD_KEY)
        )

    def apply(self, amendments_df: DataFrame) -> None:
        """Upsert a batch of updates, inserts and withdrawals without reading existing rows.

        Amendments with a null ``uin`` cannot be matched to a record and are rejected.
        """
        if not self._released.exists():
            raise RuntimeError("initialize the log before applying amendments to it")
        self._rejected.upsert(amendments_df.filter(isnull("uin")).distinct())
        self._amended.upsert(get_latest_amendments(amendments_df))

    def compact(self) -> None:
        """Drop superseded amendments. Compaction also runs automatically after enough batches."""
        self._amended.compact()

    def records(self) -> DataFrame:
        """Return the current log. Each row has either a ``release_id`` or an ``amendment_id``."""
        released_table = BucketedTable(
            self._spark, self._released.path, VISIT_LOG_SCHEMA, RECORD_KEY
        )
        unchanged_df = released_table.join(
            self._amended.versions().select(*RECORD_KEY), "left_anti"
        )
        merged_df = union_by_name(
            [unchanged_df, self._amended.read().filter("withdrawn IS NOT TRUE")]
        )
        return merged_df.select("release_id", *RECORD_COLUMNS, "amendment_id")

    def rejected(self) -> DataFrame:
        return self._rejected.read()
