"""Backfills: replay archived files or stored rows through the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.runtime import new_folder_path
from reviewlake.sources.files import Folder, resolve_arrow_filesystem
from reviewlake.sources.landing import escape_file_name


def restore_files(archive: DataFrame, folder: str | None = None) -> str:
    """Write each ``file_name`` and ``file_bytes`` row as a file, and return the landing folder.

    Executors write to a hidden temporary file and then rename it, so a retried task or a running
    stream never sees a partially written file.
    """
    folder = folder or new_folder_path(archive.sparkSession, "landing")
    uri = Folder(archive.sparkSession, folder).create().uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_filesystem(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                if "/" in name or not name:
                    raise ValueError(f"not the name of a landed file: {name!r}")
                temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{escape_file_name(name)}")
            yield batch.select(["file_name"])

    written = archive.select("file_name", "file_bytes").mapInArrow(
        write_files, "file_name string"
    )
    written.write.format("noop").mode("append").save()
    return folder


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` similarly sized ranges of the non-null ``arrival_col``."""
    if num_batches == 1:
        return [df]
    fractions = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(
            F.percentile_approx(arrival_col, fractions).cast("array<string>")
        ).first()[0]
        or []
    )
    batches, remaining = [], df
    for boundary in boundaries:
        in_batch = F.col(arrival_col) <= F.lit(boundary).cast(
            df.schema[arrival_col].dataType
        )
        batches.append(remaining.filter(in_batch))
        remaining = remaining.filter(~in_batch)
    return [*batches, remaining]


def replay_files(
    archive: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Restore archived files in batches ordered by ``landed_at``.

    After each batch, ``start_query`` runs until it has processed all available files.
    """
    folder = new_folder_path(archive.sparkSession, "landing")
    for batch_df in split_into_batches(archive, "landed_at", num_batches):
        start_query(restore_files(batch_df, folder)).awaitTermination()


def replay_rows(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Stream stored rows in batches ordered by ``arrival_col``.

    After each batch, ``start_query`` runs until it has processed all available rows.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "feed")
    for batch_df in split_into_batches(df, arrival_col, num_batches):
        batch_df.write.parquet(folder, mode="append")
        start_query(
            spark.readStream.schema(df.schema).parquet(folder)
        ).awaitTermination()
