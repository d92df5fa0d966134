"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``documents`` and pass extra columns through unchanged. See
``reviewlake.llm`` for handling of null or duplicate ids, null or very long texts and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.byte_bpe import ByteBpe
from reviewlake.llm.decontamination import drop_contaminated_docs
from reviewlake.llm.language_id import LanguageModel
from reviewlake.llm.line_templates import TemplateRule, drop_template_lines
from reviewlake.llm.near_duplicates import drop_near_duplicates
from reviewlake.llm.queries import BYTE_BPE_RANKS, read
from reviewlake.runtime import new_folder_path, step


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one known language.

    The language classifier is trained on the documents with a non-null ``lang``.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document that contains them.

    Documents with no remaining content are dropped, and ``n_chars`` is recomputed.
    """
    cleaned_df = drop_template_lines(docs, TemplateRule(keep_first=True))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    return drop_contaminated_docs(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text."""
    encoded_df = ByteBpe(BYTE_BPE_RANKS).encode(docs, decode=True)
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared folder."""
    output_dir = new_folder_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with step(name):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
