"""Ready-to-run queries for the corpus operators, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as
``<name>.parquet``. Queries that produce token ids return checksums, so runs or implementations can
be compared without storing the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.byte_bpe import ByteBpe
from reviewlake.llm.decontamination import flag_contaminated_docs
from reviewlake.llm.documents import as_lookup_table
from reviewlake.llm.language_id import LanguageModel
from reviewlake.llm.line_templates import dedup_lines
from reviewlake.llm.near_duplicates import cluster_near_duplicates
from reviewlake.llm.token_counts import count_tokens
from reviewlake.llm.token_shards import read_shards, write_shards
from reviewlake.llm.toxicity import ToxicityModel
from reviewlake.llm.url_rules import apply_url_rules, create_rules_df
from reviewlake.llm.vector_search import PartitionIndex
from reviewlake.runtime import new_folder_path, pin, repartition_if_small

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_BPE_MODEL = "piece_bpe_32k.model"

# Crawl filtering rules as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document, returning its token count and digests of ids and decoded bytes."""
    docs = read(spark, data_dir, "documents")
    return (
        ByteBpe(BYTE_BPE_RANKS)
        .encode(docs, packed=True, decode=True)
        .select(
            "doc_id",
            F.expr("length(token_ids) DIV 4 AS n_tokens"),
            F.sha2("token_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Unmatched pages are allowed."""
    return apply_url_rules(
        read(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT a.page_id, a.host, a.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    ORDER BY length(r.host || r.path) DESC
    LIMIT 1
) best ON true
"""


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Simple-8b token shards and read back each document's offset, token count and CRC."""
    shard_dir = new_folder_path(spark, "token-shards")
    docs = read(spark, data_dir, "documents")
    write_shards(docs, shard_dir, WORD_BPE_TOKENIZER, end_id=1, by_word=True)
    return read_shards(spark, shard_dir, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) DIV 4 AS n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 4,096-token context window."""
    return count_tokens(read(spark, data_dir, "documents"), PIECE_BPE_MODEL, limit=4096)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes (CRC32) to the given fold. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One fifth are ``held_out`` from training.

    A document with multiple labels counts as toxic if any label is positive.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(0, 5)
    train_labels = read(spark, data_dir, "labels").filter(~is_held_out)
    doc_labels = pin(train_labels.groupBy("doc_id").agg(F.max("toxic").alias("label")))
    model = ToxicityModel.fit(
        repartition_if_small(docs).join(as_lookup_table(doc_labels), "doc_id")
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One quarter are ``held_out`` from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding self, of each vector with an id divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    return PartitionIndex.build(embeddings, k=5).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its duplicate cluster, which is the one to keep."""
    return cluster_near_duplicates(read(spark, data_dir, "documents")).drop("digest")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matched item and location."""
    return flag_contaminated_docs(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line templates shared by five or more texts and long lines shared by two or more."""
    return dedup_lines(read(spark, data_dir, "documents"))
