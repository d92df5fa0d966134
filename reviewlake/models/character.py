"""Style clustering and wine similarity search based on tasting note embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.vectors import (
    as_lists,
    as_matrix,
    each_dimension,
    unit,
    unit_rows,
)
from reviewlake.operators.joins import collect_if_small
from reviewlake.operators.lexicon import embedding_size, with_embedding, with_vector
from reviewlake.operators.neighbors import nearest_others
from reviewlake.runtime import ConvergenceError, pin
from reviewlake.sources.lake import Lake

MAX_ROUNDS = 500
NOTES_PER_TASK = 100_000


def _find_centers(unit_vectors: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Find k-means centers for distinct ``direction`` vectors, weighted by the ``count`` column."""
    if (rows := collect_if_small(unit_vectors, num_clusters)) is not None:
        return np.array(sorted(row.direction for row in rows))
    features = unit_vectors.select(
        array_to_vector("direction").alias("features"), "count"
    )
    kmeans = KMeans(
        weightCol="count", k=num_clusters, seed=seed, tol=2e-3, maxIter=MAX_ROUNDS
    )
    model = kmeans.fit(features)
    if len(model.clusterCenters()) < num_clusters:
        # With very few points, the default initialization can produce fewer than k centers.
        model = kmeans.setInitMode("random").fit(features)
    if model.summary.numIter >= MAX_ROUNDS:
        raise ConvergenceError(
            f"the style centers still move after {MAX_ROUNDS} rounds"
        )
    return np.array(model.clusterCenters())


def train_styles(
    lake: Lake, notes: DataFrame, num_styles: int = 8, seed: int = 7
) -> None:
    """Run k-means on each note's normalized ``vector`` and save the style centers."""
    # Deduplicate and weight by count, so that duplicate notes cannot seed two clusters.
    unit_vector = unit("vector").cast("array<float>").alias("direction")
    unit_vectors = notes.groupBy(unit_vector).count()
    # Spark sizes partitions by compressed bytes, but k-means caches and rescans uncompressed data.
    num_partitions = notes.count() // NOTES_PER_TASK + 1
    if num_partitions > lake.spark.sparkContext.defaultParallelism:
        unit_vectors = unit_vectors.repartition(num_partitions, "direction")
    centers = _find_centers(pin(unit_vectors), num_styles, seed)
    table = pa.table({"style": np.arange(len(centers)), "center": as_lists(centers)})
    lake.table("models", "style_centers").replace(lake.spark.createDataFrame(table))


def with_style(lake: Lake, notes: DataFrame) -> DataFrame:
    """Add the ``style`` whose saved center is nearest to each normalized ``vector``."""
    centers_table = lake.table("models", "style_centers").read().toArrow()
    centers = as_matrix(centers_table.sort_by("style")["center"])

    @F.arrow_udf("bigint")
    def find_nearest_center(vectors: pa.Array) -> pa.Array:
        unit_vectors = unit_rows(as_matrix(vectors, centers.shape[1]))
        return pa.array(
            ((centers**2).sum(axis=1) - 2 * unit_vectors @ centers.T).argmin(axis=1)
        )

    return notes.withColumn("style", find_nearest_center("vector"))


def cluster_by_style(
    lake: Lake, notes: DataFrame, lexicon: DataFrame, num_styles: int = 8
) -> DataFrame:
    """Cluster the ``notes`` that have a vector and return them with their ``style``."""
    embedded = pin(with_vector(notes, "description", lexicon))
    if embedded.isEmpty():
        return embedded.selectExpr(*notes.columns, "0L AS style")
    train_styles(lake, embedded, num_styles)
    return with_style(lake, embedded).drop("vector")


def compute_wine_vectors(facts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the mean ``vector`` of known tokens in each wine's notes, dropping zero vectors."""
    notes = facts.select("wine_key", "description").dropna()
    mean_template = "try_divide(sum(embedding[{}] * known_tokens), sum(known_tokens))"
    return (
        with_embedding(notes, "description", lexicon)
        .groupBy("wine_key")
        .agg(each_dimension(mean_template, embedding_size(lexicon)[1]).alias("vector"))
        .filter("exists(vector, x -> x != 0)")
    )


def find_similar_wines(
    facts: DataFrame,
    lexicon: DataFrame,
    k: int = 5,
    probes: int = 8,
    recall: float = 0.95,
) -> DataFrame:
    """Find each wine's ``k`` approximate nearest neighbors, with their exact cosine similarity.

    Searches at least ``probes`` index cells, and more if needed to reach the measured ``recall``.
    """
    vectors = compute_wine_vectors(facts, lexicon)
    neighbors = nearest_others(vectors, "wine_key", k, probes, recall=recall)
    return neighbors.withColumnRenamed("neighbor", "similar_wine_key")
