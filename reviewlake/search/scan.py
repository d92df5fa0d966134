"""One-off word search straight over Bronze: two scans, no index and no shuffle of notes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.measures import measure_aggs
from reviewlake.functions.text import tokens
from reviewlake.operators.ranking import top_rows
from reviewlake.search.requests import (
    STORED_COLUMNS,
    InvalidRequest,
    apply_filter,
    check_shape,
)
from reviewlake.search.scoring import best_first, documents_of, rarity, saturation


class FullScanSearcher:
    """Answers ``queries`` from ``reviews``, after one pass that counts the words of them all."""

    def __init__(self, reviews: DataFrame, *queries: str):
        self._documents = documents_of(reviews)
        self._queries = queries
        asked = F.array_distinct(tokens(F.lit(" ".join(queries))))
        # The empty term stands for the corpus as a whole: every document holds it.
        held = F.explode(F.array_append(F.array_intersect("tokens", asked), ""))
        counts = (
            self._documents.select(tokens("description").alias("tokens"))
            .select(held.alias("term"), F.array_size("tokens").alias("length"))
            .groupBy("term")
            .agg(F.count("*").alias("holders"), F.avg("length").alias("mean_length"))
            .collect()
        )
        self._holders = {row.term: row.holders for row in counts}
        self._mean_length = next(
            (row.mean_length for row in counts if not row.term), 0.0
        )

    def hits(self, query: str, search_filter: Mapping | None = None) -> DataFrame:
        """The documents that pass the filter and hold a word of ``query``, with their ``score``.

        Word statistics cover all documents, so a filter never changes a score.
        """
        if query not in self._queries:
            raise InvalidRequest(f"this scan was not prepared for {query!r}")
        relative_length = f"array_size(tokens) / {self._mean_length}D"
        parts = []
        for term in sorted(self._holders.keys() - {""}):
            weight = rarity(f"{self._holders[term]}L", f"{self._holders['']}L")
            occurrences = (
                f"(array_size(matches) - array_size(array_remove(matches, '{term}')))"
            )
            parts.append(f"{weight} * {saturation(occurrences, relative_length)}")
        score = F.expr(
            f"aggregate(array({', '.join(parts)}), 0D, (sum, part) -> sum + part)"
        )
        matches = F.filter(
            "tokens", lambda token: F.array_contains(tokens(F.lit(query)), token)
        )
        # Columns that come from a generator are not computed a second time for a filter on them.
        return (
            apply_filter(self._documents, search_filter)
            .withColumn("tokens", F.explode(F.array(tokens("description"))))
            .withColumn("matches", F.explode(F.array(matches)))
            .filter("array_size(matches) > 0")
            .withColumn("score", score)
            .drop("tokens", "matches")
        )

    def search(
        self,
        query: str,
        columns: Sequence[str] = STORED_COLUMNS,
        limit: int = 5,
        search_filter: Mapping | None = None,
    ) -> DataFrame:
        """The best ``limit`` hits with the chosen columns, which also break ties."""
        check_shape(columns, limit)
        hits = self.hits(query, search_filter).select(*columns, "score")
        best = top_rows(hits, best_first("score", *columns), limit, "hit_rank")
        return best.select("hit_rank", *columns, "score")

    def shortlist(
        self, brief: str, search_filter: Mapping | None = None, size: int = 20
    ) -> DataFrame:
        """The wineries whose best note matches ``brief`` best, with a profile of all their hits."""
        wineries = (
            self.hits(brief, search_filter)
            .filter("winery != ''")
            .groupBy("winery")
            .agg(
                F.count("*").alias("hit_count"),
                F.max("score").alias("best_score"),
                *measure_aggs("avg_points", "avg_price"),
            )
        )
        best = top_rows(
            wineries, best_first("best_score", "winery"), size, "shortlist_rank"
        )
        return best.select("shortlist_rank", *wineries.columns)
