"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import null_safe_join
from reviewlake.runtime import pin


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parents[parent]
        return node

    for batch in batches:
        for a, b in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], schema=batch.schema
        )


def connected_components(edges: DataFrame, max_local_edges: int = 0) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has an edge ``(a, b)`` to another node.

    Each iteration merges every node into the member of its neighborhood with the lowest hash. The
    graph shrinks by a constant factor, so even a long chain needs only O(log n) iterations. Once at
    most ``max_local_edges`` edges remain, a single union-find task replaces the final iterations.
    """
    mappings: list[DataFrame] = []
    while (
        num_edges := (edges := pin(edges.filter("a != b").distinct())).count()
    ) > max_local_edges:
        priority = F.xxhash64(F.lit(len(mappings)), "near")
        mapping = pin(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(F.min_by("near", priority).alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            endpoint_mapping = mapping.selectExpr(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            )
            edges = null_safe_join(edges, endpoint_mapping, [endpoint])
        edges = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )

    remaining = edges.selectExpr("a AS node", "b AS component")
    labels = (
        remaining.coalesce(1).mapInArrow(_union_find, remaining.schema)
        if num_edges
        else remaining.limit(0)
    )
    # Propagate labels from the smallest graph back to the largest, so it is joined only once.
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = null_safe_join(
            mapping, final_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels
