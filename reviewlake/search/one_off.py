"""Ad hoc keyword search over a lake, using the index if current and a full scan otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from reviewlake.runtime import repartition_if_small
from reviewlake.search.index import WordIndex
from reviewlake.search.requests import STORED_COLUMNS, check_shape, single_request
from reviewlake.search.scan import FullScanSearcher
from reviewlake.sources.lake import Lake


def search_notes(
    lake: Lake,
    query: str,
    columns: Sequence[str] = STORED_COLUMNS,
    limit: int = 5,
    search_filter: Mapping | None = None,
) -> DataFrame:
    """Return the top ``limit`` hits with ``hit_rank``, ``columns`` and ``score``.

    Ties are broken by ``columns``. Uses the word index if it is up to date with Bronze, and
    otherwise falls back to a full scan of Bronze, which returns the same hits.
    """
    check_shape(columns, limit)
    index = WordIndex(lake)
    if index.is_current(lake.bronze):
        hits = index.search(
            single_request(lake.spark, query, limit, search_filter), columns
        )
        return hits.select("hit_rank", *columns, "score")
    return FullScanSearcher(repartition_if_small(lake.bronze.read()), query).search(
        query, columns, limit, search_filter
    )
