"""Deliver a table's newly appended rows to a consumer for exactly-once processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.changes import INSERT
from reviewlake.sources.files import Journal
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import (
    BatchedTable,
    Table,
    encode_batch_names,
    decode_batch_names,
)


@dataclass(frozen=True)
class ChangeBatch:
    """A snapshot of one batch of changes. ``name`` is stable across redeliveries."""

    name: str
    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class _ConsumerState:
    entry: int = 0
    offset: str | None = None
    frozen_until: str | None = None
    frozen_rows: int = 0


class Consumer:
    """Tracks one reader's offset in a table whose ``offset_column`` increases as rows arrive.

    A new consumer starts after ``start_after`` if given, or from the beginning otherwise.
    """

    def __init__(
        self, lake: Lake, name: str, offset_column: str, start_after: object = None
    ):
        self._name = name
        self._position = offset_column
        self._start = _ConsumerState(
            offset=None if start_after is None else str(start_after)
        )
        self._log = Journal(lake.spark, lake.path("consumers", f"{name}/log"))
        self._frozen = Table(lake.spark, lake.path("consumers", f"{name}/frozen"))

    def _progress(self) -> _ConsumerState:
        return _ConsumerState(**entry) if (entry := self._log.latest()) else self._start

    def _record(self, state: _ConsumerState) -> _ConsumerState:
        state = replace(state, entry=state.entry + 1)
        self._log.append(asdict(state))
        return state

    @property
    def offset(self) -> str | None:
        """The offset up to which all rows have been consumed."""
        return self._progress().offset

    @contextmanager
    def take(self, df: DataFrame) -> Iterator[ChangeBatch]:
        """Yield a snapshot of the rows past the offset, and commit the new offset on success.

        After an error, the next call redelivers the same rows even if more have arrived. Rows
        without a ``change_action`` are tagged as inserts. A batch stays readable until the next
        non-empty batch is taken.
        """
        if "change_action" not in df.columns:
            df = df.select(F.lit(INSERT).alias("change_action"), "*")
        state = self._progress()
        if state.frozen_until is None:
            if state.offset is not None:
                offset = F.lit(state.offset).cast(df.schema[self._position].dataType)
                df = df.filter(F.col(self._position) > offset)
            end_offset, count = df.agg(
                F.max(self._position).cast("string"), F.count("*")
            ).first()
            if not count:
                yield ChangeBatch(f"{self._name}-idle", df.limit(0), 0)
                return
            self._frozen.replace(df)
            state = self._record(
                replace(state, frozen_until=end_offset, frozen_rows=count)
            )
        yield ChangeBatch(
            f"{self._name}-{state.entry}", self._frozen.read(), state.frozen_rows
        )
        self._record(_ConsumerState(state.entry, offset=state.frozen_until))


def process_new_batches(
    lake: Lake,
    table: BatchedTable,
    consumer: str,
    handler: Callable[[DataFrame, str], object],
) -> None:
    """Call ``handler(df, batch_name)`` for each batch of ``table`` that is new to ``consumer``.

    A batch on which ``handler`` failed is retried first, under the same name.
    """
    log = Journal(lake.spark, lake.path("consumers", consumer))
    origin = table.origin()
    state = log.latest() or {"origin": origin, "done": []}
    if state["origin"] != origin:
        raise RuntimeError(
            f"{table.path} was reloaded since '{consumer}' began to read it"
        )
    processed = decode_batch_names(state["done"])
    in_progress = state.get("begun")
    for batch in sorted(
        table.batches() - processed, key=lambda name: (name != in_progress, name)
    ):
        log.append(state | {"begun": batch})
        handler(table.read_batches([batch]), f"v{origin}-{batch}")
        processed.add(batch)
        log.append(state := {"origin": origin, "done": encode_batch_names(processed)})
