"""Data lake layout: table locations under a single root path."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.runtime import new_folder_path, enable_skew_join_optimization
from reviewlake.sources.star import Star
from reviewlake.sources.tables import BatchedTable, Table


class Lake:
    """A medallion lake: Bronze (raw), Silver (star schema), Gold (reports), Monitoring (checks).

    Each callback in ``watchers`` receives the layer and table name after every commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = enable_skew_join_optimization(spark)
        self.root = root.rstrip("/")
        self.watchers: dict[str, Callable[[str, str], None]] = {}

    @classmethod
    def new(cls, spark: SparkSession) -> Lake:
        """Create an empty lake under the session's shared directory."""
        return cls(spark, new_folder_path(spark, "lake"))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def announce(self, layer: str, name: str) -> None:
        """Notify the watchers that a table has changed."""
        for watcher in self.watchers.values():
            watcher(layer, name)

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark, self.path(layer, name), partial(self.announce, layer, name)
        )

    def batched(self, layer: str, name: str, schema: StructType) -> BatchedTable:
        on_commit = partial(self.announce, layer, name)
        return BatchedTable(self.spark, self.path(layer, name), schema, on_commit)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    def monitoring(self, name: str) -> Table:
        return self.table("monitoring", name)

    @cached_property
    def bronze(self) -> BatchedTable:
        return self.batched("bronze", "reviews", schemas.BRONZE)

    @cached_property
    def quarantine(self) -> BatchedTable:
        """Records rejected during Bronze ingestion."""
        return self.batched("bronze", "quarantine", schemas.REJECT_SCHEMA)

    @cached_property
    def loaded_files(self) -> BatchedTable:
        """Ingestion results for each loaded file."""
        return self.batched("bronze", "loaded_files", schemas.LOADED_FILE_SCHEMA)

    @cached_property
    def silver(self) -> dict[str, BatchedTable]:
        return {
            name: self.batched("silver", name, schema)
            for name, schema in schemas.STAR_SCHEMAS.items()
        }

    @property
    def facts(self) -> BatchedTable:
        return self.silver[schemas.FACT_TABLE]

    def is_empty(self) -> bool:
        return not (self.bronze.batches() or self.facts.batches())

    def star(self) -> Star:
        return Star(lambda name: self.silver[name].read())
