"""Shared helpers for processing text in bounded chunks and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.llm.arrays import slice_by_weight
from reviewlake.operators.joins import broadcast_if_small

T = TypeVar("T")

CHUNK_BYTES = 2**20
MAX_LOOKUP_BYTES = 16 * 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_digest(column: str = "text") -> Column:
    """Return a 16-byte digest to shuffle in place of the full text."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce(F.col(column), F.lit("")), 256), 1, 32)
    )


def with_digest(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, the computed ``digest`` and ``text``."""
    return docs.select("doc_id", text_digest().alias("digest"), "text")


def as_lookup_table(pinned_df: DataFrame) -> DataFrame:
    """Prepare a pinned DataFrame for a lookup join: broadcast if small, otherwise shuffled."""
    return broadcast_if_small(pinned_df, MAX_LOOKUP_BYTES)


def join_doc_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join pinned results back to their documents on ``doc_id`` and ``digest``.

    The two sides are aliased as ``docs`` and ``found`` to avoid column name collisions.
    """
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id"))
    same_text = text_digest("docs.text") == F.col("found.digest")
    return docs.alias("docs").join(
        as_lookup_table(results).alias("found"), same_id & same_text, how
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few MB, unless the user has configured it.

    Both the JVM and Python hold off-heap buffers several times the batch size and rarely free them.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    return df


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of one ``text`` value plus at most ``chunk_bytes`` of other text."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    passthrough_cols: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``passthrough_cols`` and ``text``.

    ``func`` returns the output columns and may produce any number of rows.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.record_batch(list(func(chunk)), names=names)

    return (
        limit_arrow_batch_size(docs)
        .select(*passthrough_cols, sanitize_text().alias("text"))
        .mapInArrow(map_batches, schema)
    )


def build_output_schema(
    docs: DataFrame, passthrough_cols: Sequence[str], fields: str
) -> StructType:
    """Build a schema of ``passthrough_cols`` from ``docs``, followed by the DDL ``fields``."""
    return StructType(
        [*docs.select(*passthrough_cols).schema, *StructType.fromDDL(fields)]
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    fields: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each row to ``passthrough_cols`` plus the ``fields`` ``func`` computes from its text."""

    def map_chunk(chunk: pa.RecordBatch) -> list:
        return [*chunk.columns[:-1], *func(chunk["text"])]

    return flat_map_texts(
        docs,
        map_chunk,
        build_output_schema(docs, passthrough_cols, fields),
        passthrough_cols,
        chunk_bytes,
    )


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``build`` so that it runs once per Python worker instead of once per task."""
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> T:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build
