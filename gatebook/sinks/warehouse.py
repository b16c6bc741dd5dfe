"""Star schema for the visit log: a visits fact table with visitor and visitee dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit
from pyspark.sql.types import LongType, StructType

from gatebook.operators.bucketed import replaced_in_place
from gatebook.operators.joins import (
    HotKeys,
    fits_broadcast,
    hot_keys_from_counts,
    join_null_safe,
    skew_join,
)
from gatebook.operators.numbering import number_rows
from gatebook.operators.rows import check_row_count, union_by_name
from gatebook.schema import VISITEE, VISITOR
from gatebook.sinks.keyed_table import KeyedTable
from gatebook.sinks.partitioned_table import PartitionedTable
from gatebook.sources.tables import VISIT_LOG_SCHEMA
from gatebook.workspace import materialize

_VISIT_SCHEMA = StructType(
    [field for field in VISIT_LOG_SCHEMA if field.name not in (*VISITOR, *VISITEE)]
)
_VISIT_SCHEMA = _VISIT_SCHEMA.add("visitor_id", LongType()).add(
    "visitee_id", LongType()
)


@dataclass(frozen=True)
class DimensionBatch:
    """The name-to-id lookup (``ids``) and visits per name (``counts``) for one batch and role.

    Names that do not identify a person are counted too, because their rows also go through the
    joins.
    """

    ids: DataFrame
    counts: DataFrame


class PersonDimension:
    """Dimension table for one role: names, ``<role>_id`` and lowest release id (``<role>_since``).

    The natural key is an exact match on ``name_columns``, the last of which must not be null.
    """

    def __init__(
        self, spark: SparkSession, path: str, role: str, name_columns: tuple[str, ...]
    ) -> None:
        self.id = f"{role}_id"
        self._since = f"{role}_since"
        self._names = name_columns
        schema = [
            f"{self.id} BIGINT",
            *(f"{name} STRING" for name in name_columns),
            f"{self._since} BIGINT",
        ]
        self.table = KeyedTable(
            spark, f"{path}/{role}s", ", ".join(schema), name_columns, unique=True
        )

    def register(self, log: DataFrame) -> DimensionBatch:
        """Assign sequential surrogate keys to new people in ``log``. Existing ids never change."""
        incoming = log.groupBy(*self._names).agg(
            F.min("release_id").alias("release"), count("*").alias("visits")
        )
        joined = join_null_safe(incoming, self.table.read(), self._names, "left")
        joined = materialize(joined, "people")
        matched = joined.filter(isnotnull(self.id))
        unmatched = joined.filter(isnull(self.id) & isnotnull(self._names[-1]))

        max_id = self.table.versions().agg(F.max(self.id)).first()[0] or 0
        inserts = number_rows(
            unmatched.select(*self._names, "release"), self._names, "number"
        )
        inserts = inserts.withColumn(self.id, col("number") + max_id)
        upserts = union_by_name(
            [inserts, matched.filter(col("release") < col(self._since))]
        )
        self.table.upsert(upserts.withColumn(self._since, col("release")))

        id_lookup = self.table.read().drop(self._since)
        if max_id and not fits_broadcast(id_lookup):
            # Shuffle only the people in this batch. The id filter skips the older data files.
            inserted = self.table.versions().filter(col(self.id) > max_id)
            id_lookup = union_by_name([matched, inserted]).select(*id_lookup.columns)
        return DimensionBatch(id_lookup, joined.select(*self._names, "visits"))

    def replace_names(
        self, df: DataFrame, batch: DimensionBatch, length: int
    ) -> DataFrame:
        """Replace the name columns with ids. ``df`` holds the ``length`` rows of ``batch``."""
        hot_keys = hot_keys_from_counts(batch.counts, self._names, "visits", length)
        joined = skew_join(
            df, batch.ids, self._names, "left", hot=hot_keys, null_safe=True
        )
        return joined.drop(*self._names)

    def add_names(self, df: DataFrame, hot_keys: HotKeys, spread_by: str) -> DataFrame:
        """Join names onto ``df`` by id. ``hot_keys`` and ``spread_by`` are passed to ``skew_join``."""
        return skew_join(
            df, self.table.read(), [self.id], "left", hot=hot_keys, spread_by=spread_by
        )

    def check(self, visits: DataFrame) -> DataFrame:
        """Validate that each id in ``visits`` matches exactly one person. Return visits per id."""
        fact_ids = visits.select(self.id, lit(True).alias("used"))
        dimension_ids = self.table.read().select(self.id, lit(True).alias("held"))
        grouped = union_by_name([fact_ids, dimension_ids]).groupBy(self.id)
        counts = grouped.agg(
            count("used").alias("visits"), count("held").alias("people")
        )
        counts = materialize(counts.filter("visits > 0"), "ids")
        invalid_ids = counts.filter(isnotnull(self.id) & (col("people") != 1))
        check_row_count(
            f"values of {self.id} without exactly one person", invalid_ids.count(), 0
        )
        return counts.drop("people")


class VisitWarehouse:
    """The ``visitors``, ``visitees`` and ``visits`` tables under ``path``. Single writer only.

    Dimensions are written before the visits that reference them, and each release's partition is
    overwritten in full. Loads are therefore idempotent: rerunning a failed or completed load
    changes no ids and duplicates no rows. Releases can be loaded in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.visitors = PersonDimension(spark, path, "visitor", VISITOR)
        self.visitees = PersonDimension(spark, path, "visitee", VISITEE)
        self.visits = PartitionedTable(
            spark, f"{path}/visits", _VISIT_SCHEMA, "release_id", rebalance=False
        )

    def load(self, log: DataFrame) -> None:
        """Load complete releases of the raw log without reading or rewriting earlier visits."""
        visitor_batch = self.visitors.register(log)
        visitee_batch = self.visitees.register(log)
        row_count = _count_visits(visitee_batch.counts)

        def look_up_ids(names: DataFrame) -> DataFrame:
            with_visitee_ids = self.visitees.replace_names(
                names, visitee_batch, row_count
            )
            return self.visitors.replace_names(
                with_visitee_ids, visitor_batch, row_count
            )

        with replaced_in_place(
            log, (*VISITOR, *VISITEE), look_up_ids, row_count
        ) as visits:
            self.visits.replace(visits)

    def check(self) -> dict[str, HotKeys]:
        """Validate that each stored id matches one person. Return the hot keys per id column."""
        visits = self.visits.read()
        counts = {
            dimension.id: dimension.check(visits)
            for dimension in (self.visitors, self.visitees)
        }
        row_count = _count_visits(counts[self.visitees.id])
        return {
            key: hot_keys_from_counts(counts[key], [key], "visits", row_count)
            for key in counts
        }

    def named_visits(self, hot_keys: Mapping[str, HotKeys] | None = None) -> DataFrame:
        """Return all visits joined with the names and first releases from both dimensions.

        ``hot_keys`` is the result of ``check``. If omitted, it is computed by counting the ids.
        """
        visits = self.visits.read()
        # Salting hot ids by the whole row would read and shuffle columns that could be pruned.
        enriched = visits.withColumn("_position", col("_metadata.row_index"))
        # Visitees are few and often broadcast, so joining them last avoids shuffling their names.
        for dimension in (self.visitors, self.visitees):
            hot_ids = (
                hot_keys[dimension.id] if hot_keys else HotKeys(visits, [dimension.id])
            )
            enriched = dimension.add_names(enriched, hot_ids, "_position")
        return enriched.drop("_position")


def _count_visits(counts: DataFrame) -> int:
    """Sum the visits in one role's ``counts``. Both roles give the same total; visitees are fewer."""
    return counts.agg(F.sum("visits")).first()[0] or 0
