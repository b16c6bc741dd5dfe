"""Apply and track amendments, the corrections issued after a release.

An amendment contains a full record, keyed by appointment number and visitor name. The latest
amendment for a key is either an upsert, which replaces all existing rows with a single row, or a
withdrawal, which deletes them. Resent amendments are deduplicated, and those with a null
appointment number are ignored.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    desc,
    expr,
    getbit,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from gatebook.operators.joins import skew_join
from gatebook.operators.key_filter import BloomKeyFilter
from gatebook.operators.numbering import number_rows
from gatebook.operators.rows import union_by_name
from gatebook.schema import AMENDMENT_ORDER, RECORD_COLUMNS, RECORD_KEY
from gatebook.workspace import materialize


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each record key."""
    content = struct(*(name for name in amendments.columns if name not in RECORD_KEY))
    return (
        amendments.filter(isnotnull("uin"))
        .groupBy(*RECORD_KEY)
        .agg(max_by(content, struct(*AMENDMENT_ORDER)).alias("content"))
        .select(*RECORD_KEY, "content.*")
    )


def get_log_as_of(
    log: DataFrame, releases: DataFrame, amendments: DataFrame, as_of_date: date
) -> DataFrame:
    """Return a snapshot of the raw log at the end of ``as_of_date``, to reproduce past reports.

    Amendments issued by that date are applied to the releases published by that date. Each row has
    either a ``release_id`` or an ``amendment_id``.
    """
    published_releases = releases.filter(col("published_on") <= as_of_date).select(
        "release_id"
    )
    released_rows = skew_join(log, published_releases, ["release_id"], "left_semi")
    issued_amendments = amendments.filter(to_date("issued_at") <= as_of_date)
    latest_amendments = materialize(
        get_latest_amendments(issued_amendments), "amendments"
    )
    amended_keys = latest_amendments.select(*RECORD_KEY)
    bloom_filter = BloomKeyFilter(amended_keys, RECORD_KEY)
    unamended_rows = bloom_filter.ruled_out(released_rows).unionByName(
        skew_join(
            bloom_filter.candidates(released_rows),
            amended_keys,
            RECORD_KEY,
            "left_anti",
            null_safe=True,
        )
    )
    snapshot = union_by_name(
        [unamended_rows, latest_amendments.filter("withdrawn IS NOT TRUE")]
    )
    return snapshot.select("release_id", *RECORD_COLUMNS, "amendment_id")


def amendment_history(amendments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each amendment's ``version_no`` and validity interval.

    A record's latest amendment has a null ``valid_to`` and is flagged ``is_current`` unless it is a
    withdrawal.
    """
    versions = (
        amendments.filter(isnotnull("uin"))
        .select(*RECORD_KEY, *AMENDMENT_ORDER, "withdrawn")
        .fillna({"withdrawn": False})
        .distinct()
    )
    history = number_rows(
        versions,
        AMENDMENT_ORDER,
        "version_no",
        RECORD_KEY,
        following={"valid_to": "issued_at"},
    )
    return history.select(
        "amendment_id",
        *RECORD_KEY,
        col("version_no").cast("int"),
        col("issued_at").alias("valid_from"),
        "valid_to",
        "withdrawn",
        (isnull("valid_to") & ~col("withdrawn")).alias("is_current"),
    )


def build_change_feed(log: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build a change feed with each amendment's ``action`` and, for updates, ``changed_columns``.

    A record's first amendment is compared with all matching rows in the raw ``log``. Later ones are
    compared with the previous amendment, unless that was a withdrawal. ``prior_rows`` is the number
    of rows compared against. The action is ``insert``, ``update``, ``delete`` or ``none``.
    """
    value_columns = [name for name in RECORD_COLUMNS if name not in RECORD_KEY]
    content = when(expr("withdrawn IS NOT TRUE"), struct(*value_columns)).alias(
        "content"
    )
    versions = amendments.filter(isnotnull("uin")).select(
        *RECORD_KEY, *AMENDMENT_ORDER, content
    )
    versions = number_rows(
        versions.distinct(),
        [desc(name) for name in AMENDMENT_ORDER],
        "age",
        RECORD_KEY,
        following={"prior": "content", "prior_id": "amendment_id"},
    )
    # Encode changed columns as a bitmask so that diffs can be aggregated with a bitwise OR.
    diff_mask = expr(
        " + ".join(
            f"if(content.{name} <=> prior.{name}, 0, {1 << i})"
            for i, name in enumerate(value_columns)
        )
    )
    first_versions = versions.filter(isnull("prior_id")).select(
        *RECORD_KEY, *AMENDMENT_ORDER, "content"
    )
    first_versions = materialize(first_versions, "firsts")
    # Few records are ever amended, so a Bloom filter avoids shuffling most of the log.
    candidate_rows = BloomKeyFilter(first_versions, RECORD_KEY).candidates(log)
    released_rows = candidate_rows.select(
        *RECORD_KEY, struct(*value_columns).alias("prior")
    )
    matched_rows = skew_join(released_rows, first_versions, RECORD_KEY, null_safe=True)
    changes = (
        union_by_name([versions, matched_rows])
        .groupBy("amendment_id", "issued_at", *RECORD_KEY)
        .agg(
            count("prior").alias("prior_rows"),
            bool_or(isnull("content")).alias("withdrawn"),
            bit_or(when(isnotnull("prior"), diff_mask)).alias("differences"),
        )
    )
    has_prior = col("prior_rows") > 0
    action = (
        when(col("withdrawn"), when(has_prior, "delete").otherwise("none"))
        .when(~has_prior, "insert")
        .when(col("differences") > 0, "update")
        .otherwise("none")
    )
    is_update = col("action") == "update"
    changed_columns = F.filter(
        lit(value_columns), lambda _, i: is_update & (getbit("differences", i) == 1)
    )
    change_feed = changes.withColumn("action", action).withColumn(
        "changed_columns", changed_columns
    )
    return change_feed.drop("withdrawn", "differences")
