"""Parquet tables that support atomic overwrites or idempotent appends of named batches.

Data is always written to a new folder that no reader uses. It becomes visible only once an entry
referencing that folder is committed to the table's journal, so a failed write leaves the table
unchanged. Each table assumes one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake.schemas import build_schema
from reviewlake.sources.files import Folder, Journal

# A version starts from either a full load or the merged rows of the previous version.
BASE, MERGED = "base", "merged"


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing ones with null."""
    return df.selectExpr(*schema_alignment_exprs(df.columns, schema))


def schema_alignment_exprs(
    source_columns: Collection[str], schema: StructType
) -> list[str]:
    """Build the SQL expressions that align ``source_columns`` to ``schema``."""
    return [
        f"CAST({f'`{field.name}`' if field.name in source_columns else 'NULL'}"
        f" AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    df.write.parquet(path, partitionBy=partition_by)


def _read(
    spark: SparkSession, schema: StructType, folders: Collection[str]
) -> DataFrame:
    if not folders:
        return align_to_schema(spark.range(1).select().limit(0), schema)
    return spark.read.schema(schema).parquet(*folders)


def _new_attempt_id() -> str:
    return uuid.uuid4().hex[:12]


class Table:
    """A query result stored as a plain Parquet folder that other tools can read at ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/_journal", on_commit)

    def _current(self) -> dict:
        if not (entry := self._journal.latest()):
            raise FileNotFoundError(f"{self.path} has not been written yet")
        return entry

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current()["schema"])

    def exists(self) -> bool:
        return bool(self._journal.latest())

    def location(self) -> str:
        """Return the data folder of the current version."""
        return f"{self.path}/{self._current()['folder']}"

    def sources(self) -> list[str]:
        """Return paths or glob patterns that match exactly the current data."""
        return [self.location()]

    def superseded(self) -> list[str]:
        """List the folders of previous and uncommitted versions, for retention cleanup."""
        folders = (
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).glob("rows-*")
        )
        return [
            folder
            for folder in folders
            if not self.exists() or folder != self.location()
        ]

    def read(self) -> DataFrame:
        entry = self._current()
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(f"{self.path}/{entry['folder']}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema with those of ``df``, and return the stored table."""
        folder = f"rows-{_new_attempt_id()}"
        _write(df, f"{self.path}/{folder}")
        self._journal.append({"folder": folder, "schema": df.schema.jsonValue()})
        return self.read()


class PartitionedTable:
    """A query result where each write overwrites only the partitions that it has rows for.

    Before the first write, it reads as an empty table with the given ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = StructType(),
        on_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._new = {"parts": {}, "schema": schema.jsonValue()}
        self._journal = Journal(spark, f"{path}/_journal", on_commit)

    def _state(self) -> dict:
        return self._journal.latest() or self._new

    def sources(self) -> list[str]:
        """Return paths or glob patterns that match exactly the current data."""
        relative_paths = ",".join(
            f"{folder}/{part}" for part, folder in self._state()["parts"].items()
        )
        return [f"{self.path}/{{{relative_paths}}}"] if relative_paths else []

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read all partitions, or only those listed in ``parts``."""
        state = self._state()
        folders = [
            f"{self.path}/{folder}/{part}"
            for part, folder in state["parts"].items()
            if parts is None or unquote(part.removeprefix("part=")) in parts
        ]
        return _read(self.spark, StructType.fromJson(state["schema"]), folders)

    def replace_parts(self, df: DataFrame, part: Column) -> None:
        """Atomically overwrite the partitions present in ``df``.

        ``part`` is the partition expression and must have bounded cardinality.
        """
        folder = f"rows-{_new_attempt_id()}"
        partitioned_df = df.withColumn("part", part).hint("rebalance", "part")
        _write(partitioned_df, f"{self.path}/{folder}", "part")
        written_parts = Folder(self.spark, f"{self.path}/{folder}").glob("part=*")
        parts = self._state()["parts"] | dict.fromkeys(written_parts, folder)
        self._journal.append({"parts": parts, "schema": df.schema.jsonValue()})


def encode_batch_names(names: Collection[str]) -> list[list]:
    """Encode runs of consecutively numbered batch names as compact ``[first, count]`` pairs."""
    runs, expected = [], None
    for name in sorted(
        names, key=lambda name: (name.rstrip("0123456789"), len(name), name)
    ):
        if name == expected:
            runs[-1][1] += 1
        else:
            runs.append([name, 1])
        expected = _offset_batch_names(name, range(1, 2))[0]
    return runs


def decode_batch_names(runs: Collection[list]) -> set[str]:
    """Expand the output of ``encode_batch_names`` back into batch names."""
    return {
        name
        for first, count in runs
        for name in _offset_batch_names(first, range(count))
    }


def _offset_batch_names(name: str, offsets: range) -> list[str]:
    prefix = name.rstrip("0123456789")
    if not (digits := name[len(prefix) :]):
        return [name]
    return [f"{prefix}{int(digits) + offset:0{len(digits)}}" for offset in offsets]


class BatchedTable:
    """A table with a declared schema that is appended to in named batches.

    Appending the same batch name again is a no-op. Overwriting the data creates a new version;
    previous versions stay readable until their owner deletes them, and ``superseded`` lists them.

    Each journal entry holds the full table state. Compaction is size-tiered: every ``pack_after``
    appended parts in one tier are copied into a single part in the next, so the number of folders
    to read grows only logarithmically with the number of batches.
    """

    pack_after = 24

    _NEW = {"version": 0, "origin": 0, "added": [], "taken": [], "parts": {}}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        on_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._declared = schema
        self._journal = Journal(spark, f"{path}/_journal", on_commit)

    def _state(self, version: int | None = None) -> dict:
        if version is None:
            return self._journal.latest() or self._NEW
        return (
            self._journal.last_where(lambda state: state["version"] <= version)
            or self._NEW
        )

    def _commit(self, **changes: object) -> None:
        self._journal.append(self._state() | changes)

    @property
    def schema(self) -> StructType:
        """The declared columns followed by those added since."""
        return build_schema(
            self._declared, StructType.fromJson({"fields": self._state()["added"]})
        )

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting data. Existing rows read as null in the new columns."""
        existing_columns = self.schema.names
        if missing := [
            field.jsonValue() for field in columns if field.name not in existing_columns
        ]:
            self._commit(added=self._state()["added"] + missing)

    def superseded(self) -> list[str]:
        """List the folders of previous versions, for retention cleanup."""
        names = Folder(self.spark, self.path).glob("version=*")
        current = self._state()["version"]
        return [
            f"{self.path}/{n}"
            for n in names
            if int(n.removeprefix("version=")) < current
        ]

    def _folder_of(self, part: dict) -> str:
        return part.get("attached") or f"{self.path}/{part['folder']}"

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Map batch names to data folders for ``version``, which defaults to the current one."""
        return {
            name: self._folder_of(part)
            for name, part in self._state(version)["parts"].items()
        }

    def sources(self) -> list[str]:
        """Return paths or glob patterns that match exactly the current data."""
        parts = self._state()["parts"].values()
        managed = ",".join(part["folder"] for part in parts if "folder" in part)
        attached = [part["attached"] for part in parts if "attached" in part]
        return [*attached, f"{self.path}/{{{managed}}}"] if managed else attached

    def origin(self) -> int:
        """Return the version of the last reload or attach, which resets batch name tracking."""
        return self._state()["origin"]

    def batches(self) -> set[str]:
        """Return the names of all committed batches, including those that were later merged."""
        return decode_batch_names(self._state()["taken"])

    def appended_share(self) -> float:
        """Return the fraction of the current version's bytes appended since it was created."""
        sizes = {
            name: Folder(self.spark, folder).size()
            for name, folder in self.parts().items()
        }
        appended_bytes = sum(
            size for name, size in sizes.items() if name not in (BASE, MERGED)
        )
        return appended_bytes / sum(sizes.values()) if appended_bytes else 0.0

    def _read(self, folders: Collection[str]) -> DataFrame:
        return _read(self.spark, self.schema, folders)

    def read(
        self, *, version: int | None = None, excluding: str | None = None
    ) -> DataFrame:
        """Read a version, optionally excluding its initial part or its latest batch."""
        return self._read(
            [f for name, f in self.parts(version).items() if name != excluding]
        )

    def read_batches(self, names: Collection[str]) -> DataFrame:
        """Read the batches in ``names``, even if they have since been merged."""
        current_parts = self.parts()
        return self._read(
            [current_parts.get(name) or self._first_folder(name) for name in names]
        )

    def _first_folder(self, batch_name: str) -> str:
        origin = self.origin()
        first_commit = self._journal.first_where(
            lambda state: state["origin"] == origin
            and batch_name in decode_batch_names(state["taken"])
        )
        if batch_name not in first_commit.get("parts", ()):
            raise LookupError(f"{self.path} has no batch {batch_name!r}")
        return self._folder_of(first_commit["parts"][batch_name])

    def _store(
        self, df: DataFrame, version: int, name: str, **metadata: object
    ) -> dict[str, dict]:
        safe_name = re.sub(r"[^\w-]", "-", name)
        folder = f"version={version}/rows-{safe_name}-{_new_attempt_id()}"
        _write(align_to_schema(df, self.schema), f"{self.path}/{folder}")
        return {name: {"folder": folder, **metadata}}

    def _pack(self) -> None:
        state = self._state()
        tier_counts = Counter(
            part["size"] for part in state["parts"].values() if "size" in part
        )
        if full_tiers := [
            tier for tier, count in tier_counts.items() if count >= self.pack_after
        ]:
            names = [
                name
                for name, part in state["parts"].items()
                if part.get("size") == full_tiers[0]
            ]
            other_parts = {
                name: part for name, part in state["parts"].items() if name not in names
            }
            df = self.read_batches(names)
            name = f"packed-{_new_attempt_id()}"
            self._commit(
                parts=other_parts
                | self._store(df, state["version"], name, size=full_tiers[0] + 1)
            )

    def put(self, df: DataFrame, batch_name: str) -> None:
        """Write a batch, overwriting a previous attempt if that was the most recent write."""
        if batch_name not in (committed := self.batches()):
            self._pack()
        elif batch_name not in self.parts():
            return
        state = self._state()
        parts = state["parts"] | self._store(df, state["version"], batch_name, size=0)
        self._commit(parts=parts, taken=encode_batch_names(committed | {batch_name}))

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append rows, matching columns by name, unless the batch is already committed."""
        if batch_name not in self.batches():
            self.put(df, batch_name)

    def withdraw(self, batch_names: Collection[str]) -> None:
        """Roll back the most recent batches, left by a load that did not complete."""
        if removed := self.parts().keys() & batch_names:
            parts = {
                n: part
                for n, part in self._state()["parts"].items()
                if n not in removed
            }
            self._commit(
                parts=parts, taken=encode_batch_names(self.batches() - removed)
            )

    def attach(self, path: str) -> None:
        """Reset the table to the Parquet data at ``path``, without copying or modifying it."""
        version = self._state()["version"] + 1
        part = {"attached": path}
        self._commit(
            version=version,
            origin=version,
            parts={BASE: part},
            taken=encode_batch_names([BASE]),
        )

    def reload(self, df: DataFrame, included_batches: Collection[str] = ()) -> None:
        """Truncate and reload the table. ``included_batches`` names the batches ``df`` covers."""
        version = self._state()["version"] + 1
        encoded_batches = encode_batch_names({BASE, *included_batches})
        parts = self._store(df, version, BASE)
        self._commit(
            version=version, origin=version, parts=parts, taken=encoded_batches
        )

    def rewrite(self, df: DataFrame, included_batches: Collection[str] = ()) -> None:
        """Overwrite the table with ``df``, derived from its rows and ``included_batches``."""
        version = self._state()["version"] + 1
        encoded_batches = encode_batch_names({*self.batches(), *included_batches})
        self._commit(
            version=version,
            parts=self._store(df, version, MERGED),
            taken=encoded_batches,
        )

    def update(self, assignments: Mapping[str, Column]) -> None:
        """Set columns on every row."""
        self.rewrite(self.read().withColumns(dict(assignments)))

    def delete(self, condition: Column) -> None:
        """Delete the rows where ``condition`` is true. Rows where it is null are kept."""
        self.rewrite(self.read().filter(~condition.eqNullSafe(True)))
