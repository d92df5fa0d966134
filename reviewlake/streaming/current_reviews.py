"""Maintain the current version of each review from out-of-order inserts, updates and deletes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators.changes import INSERT, filter_inserts
from reviewlake.plans.cleanup import get_latest_versions
from reviewlake.runtime import cached, run_concurrently
from reviewlake.schemas import CHANGE_SCHEMA, REVIEW_COLUMNS
from reviewlake.sources.folded import MergeOnReadTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import BatchedTable
from reviewlake.streaming.runner import start_stream


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, ordered by ``changed_at`` and ``change_id``."""
    order_cols = ("changed_at", "change_id")
    value_cols = (
        name for name in CHANGE_SCHEMA.names if name not in ("id", *order_cols)
    )
    latest = changes.groupBy("id").agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("last")
    )
    return latest.select("id", "last.*")


class CurrentReviews:
    """One row per review id, holding its latest change. A Bronze row counts as the oldest version.

    Each batch upserts only the ids that it changes. Deletes are kept as tombstones, so an older
    insert that arrives late cannot restore a deleted review. Rows with a null id go to
    ``without_id``.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        path = lake.path("silver", "current_reviews")
        self._versions = MergeOnReadTable(
            lake.spark, f"{path}/versions", CHANGE_SCHEMA, last_changes
        )
        self.without_id = BatchedTable(lake.spark, f"{path}/without_id", CHANGE_SCHEMA)

    def start(
        self, bronze: DataFrame, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``changes``. ``bronze`` is the initial snapshot and is read only once."""
        self.without_id.append(bronze.filter("id IS NULL"), "bronze")
        self._versions.start_from(
            get_latest_versions(bronze).withColumn("change_action", F.lit(INSERT))
        )
        return start_stream(
            changes, self._lake, "current_reviews", self._apply, trigger_interval
        )

    def _apply(self, changes: DataFrame, batch_name: str) -> None:
        with cached(changes):
            latest_changes = last_changes(changes.filter("id IS NOT NULL"))
            writes = {
                "versions": partial(self._versions.add, latest_changes, batch_name),
                "without_id": partial(
                    self.without_id.append, changes.filter("id IS NULL"), batch_name
                ),
            }
            run_concurrently(self._lake.spark, writes)

    def read(self) -> DataFrame:
        """Return the non-deleted reviews; ``last_change_id`` is null if a review never changed."""
        active_reviews = filter_inserts(self._versions.read_by("id"))
        return active_reviews.selectExpr(*REVIEW_COLUMNS, "change_id AS last_change_id")
