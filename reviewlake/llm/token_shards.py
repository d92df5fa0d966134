"""Store a corpus as binary shards of Simple-8b encoded token ids, in ascending ``doc_id`` order.

Each task streams frames to its own file. A frame holds complete documents and consists of
little-endian 64-bit integers: the magic number, the lengths of six sections, and the sections:
document ids, document offsets, Simple-8b words, escapes, and each block's word and escape offset.
Documents with a null id come first and have no entry in the document ids section.

The Parquet table ``manifest`` lists every frame with its ``file``, byte ``offset``, ``length``,
``n_tokens`` and ``start`` in the corpus. It is committed last and references only files from
successful tasks, so a lost executor leaves at worst an orphaned file that is never read.
"""

from __future__ import annotations

import os
import string
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm import simple8b
from reviewlake.llm.documents import (
    iter_chunks,
    limit_arrow_batch_size,
    cache_per_worker,
    sanitize_text,
)
from reviewlake.llm.tokens import (
    TOKENIZER_CHUNK_BYTES,
    WordCache,
    split_texts,
    ids_column,
    ids_field,
    concat_token_ids,
    read_vocabulary,
)
from reviewlake.operators.ranking import ascending, with_preceding_aggregate
from reviewlake.runtime import pin
from reviewlake.sources.files import Folder, resolve_arrow_filesystem

MAGIC = b"S8BIDS01"
_NUM_SECTIONS = 6
_PUNCTUATION = b".,;:!?"
_MARKER = " \x01 "
_FRAMES_PER_READING_TASK = 16
_FRAME_SCHEMA = "shard long, file string, offset long, length long, n_tokens long"


class Frame(NamedTuple):
    """A batch of consecutive documents; ``bounds`` holds their offsets into the token ``ids``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids.drop_null().to_numpy(),
            self.bounds,
            *simple8b.encode(self.ids),
        ]
        lengths = np.array([len(section) for section in sections])
        return b"".join(
            [MAGIC, *(part.astype("<i8").tobytes() for part in (lengths, *sections))]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Frame:
        values = np.frombuffer(data, "<i8", len(data) // 8)
        lengths = values[1 : 1 + _NUM_SECTIONS]
        body = values[1 + _NUM_SECTIONS :]
        if (
            not data.startswith(MAGIC)
            or len(lengths) < _NUM_SECTIONS
            or lengths.sum() != len(body)
        ):
            raise ValueError("not a whole frame of token ids")
        non_null_ids, offsets, *encoded = np.split(body, np.cumsum(lengths)[:-1])
        null_ids = pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())
        doc_ids = pa.concat_arrays([null_ids, pa.array(non_null_ids)])
        return cls(doc_ids, simple8b.decode(simple8b.EncodedBlocks(*encoded)), offsets)


class _Encoder:
    """Single-threaded ``tokenizers`` wrapper that encodes only uncached words or texts."""

    def __init__(self, definition: bytes, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_buffer(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._memo = WordCache(pa.binary())
        self._by_word = by_word
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[:, list(b" \n")] = by_word
        self._cuts[np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION))] = (
            by_word
        )

    def _text_ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            (encoding,) = self._library.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield array("i", encoding.ids).tobytes()

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in marker-delimited batches, or individually if the split is ambiguous."""
        (marker,) = self._text_ids([_MARKER])
        for batch in batched(words, 128):
            parts = (
                next(self._text_ids([_MARKER.join(batch)])).split(marker)
                if marker
                else []
            )
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % 4 for part in parts
            )
            yield from parts if is_valid_split else self._text_ids(batch)

    def frame(self, chunk: pa.RecordBatch, end_id: int) -> Frame:
        words, word_offsets = split_texts(chunk["text"], self._cuts)
        encode = self._word_ids if self._by_word else self._text_ids
        ids, offsets = concat_token_ids(self._memo.map(encode, words), word_offsets)
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        return Frame(chunk["doc_id"], ids_with_eos, offsets + np.arange(len(offsets)))


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by id, salting skewed ids with text hash and source partition."""
    salt_cols = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).withColumns(salt_cols)
    partitioned = texts.repartitionByRange("doc_id", *salt_cols)
    return partitioned.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize every row, append ``end_id`` and write the ids to a new folder on shared storage.

    A null or empty text yields only the end id. Null ids come first, and rows with the same id are
    ordered by a hash of their text. ``by_word`` encodes each distinct word only once; it is
    several times faster, and exact for tokenizers that drop whitespace and split both on
    whitespace and between a letter and punctuation.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has("manifest"):
        raise FileExistsError(f"{folder} already holds token shards")
    uri = target.create().uri()
    definition = read_vocabulary(tokenizer_file)
    get_encoder = cache_per_worker(spark, lambda: _Encoder(definition, by_word))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches, TOKENIZER_CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        entries = []
        fs, root = resolve_arrow_filesystem(uri)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}.s8b"
        with fs.open_output_stream(f"{root}/{name}") as file:
            for chunk in chain([first_chunk], chunks):
                frame = get_encoder().frame(chunk, end_id)
                byte_range = {
                    "offset": file.tell(),
                    "length": file.write(frame.to_bytes()),
                }
                entries.append(
                    {
                        "shard": shard,
                        "file": name,
                        **byte_range,
                        "n_tokens": len(frame.ids),
                    }
                )
        yield pa.RecordBatch.from_pylist(entries)

    frames = pin(
        limit_arrow_batch_size(_range_partition_by_id(docs)).mapInArrow(
            write_partition, _FRAME_SCHEMA
        )
    )
    order = ascending("shard", "offset")
    manifest = with_preceding_aggregate(
        frames, [], order, F.sum, F.col("n_tokens"), "start"
    )
    manifest.fillna({"start": 0}).drop("shard").write.parquet(f"{target.path}/manifest")


def read_shards(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus) and ``token_ids``.

    ``packed`` returns the ids as little-endian 32-bit integers instead of an array.
    """
    source = Folder(spark, folder)
    uri = source.uri()
    manifest = spark.read.parquet(f"{source.path}/manifest")

    def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                frame = Frame.from_bytes(file.read_at(entry["length"], entry["offset"]))
            token_ids = ids_column(frame.ids, frame.bounds, packed)
            start = entry["start"] + frame.bounds[:-1]
            yield pa.record_batch(
                {"doc_id": frame.doc_ids, "start": start, "token_ids": token_ids}
            )

    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        manifest.count() // _FRAMES_PER_READING_TASK,
    )
    schema = f"doc_id long, start long, {ids_field(packed)}"
    return manifest.repartition(num_tasks).mapInArrow(read_frames, schema)
