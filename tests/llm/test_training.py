"""Test that training samples are bounded in size before they are sorted and collected."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.llm.training import bounded_sample, oversample_candidates


def draw():
    return F.xxhash64("id") / 2.0**64 + 0.5


@pytest.mark.parametrize(
    "rows, partitions", [(0, 1), (300, 3), (30_000, 1), (30_000, 40)]
)
def test_sample_matches_first_rows_of_full_sort(spark, rows, partitions):
    df = spark.range(rows, numPartitions=partitions)
    sorted_table = df.withColumn("draw", draw()).toArrow().sort_by("draw")
    assert (
        bounded_sample(df, draw(), 500)["id"].to_pylist()
        == sorted_table["id"].to_pylist()[:500]
    )


@pytest.mark.parametrize("rows", [10_000, 1_000_000])
def test_candidate_count_does_not_grow_with_input_size(spark, rows):
    assert (
        1000 <= oversample_candidates(spark.range(rows), draw(), 1000).count() <= 1400
    )
