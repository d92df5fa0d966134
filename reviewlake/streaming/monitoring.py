"""Streaming load monitoring: row-level quality checks per load, and ingestion stall detection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.functions.clock import clock_hour
from reviewlake.functions.measures import sum_aggs
from reviewlake.operators.joins import union_by_name
from reviewlake.plans import checks
from reviewlake.plans.diagnostics import with_load_gaps
from reviewlake.runtime import cached, pin, run_concurrently
from reviewlake.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from reviewlake.sources.folded import MergeOnReadTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import BatchedTable
from reviewlake.streaming.runner import start_stream

LOAD_CHECKS = (
    checks.Check(
        "price_null_rate",
        "BRONZE",
        checks.PRICE_NULL_RATE.threshold,
        "null_prices / row_count",
    ),
    checks.Check("points_out_of_range", "BRONZE", 0, "off_scale"),
    checks.Check("resent_ids", "BRONZE", 0, "rows_with_id - first_rows"),
)

_COUNTER_COLUMNS = (
    "row_count",
    "null_prices",
    "off_scale",
    "rows_with_id",
    "first_rows",
)
_LOAD_SCHEMA = build_schema(
    load_id=LONG, loaded_at=TIME, **dict.fromkeys(_COUNTER_COLUMNS, LONG)
)
_FIRST_SEEN_SCHEMA = build_schema(id=LONG, loaded_at=TIME, load_id=LONG)
_RESULT_COLUMNS = (
    "load_id",
    "check_name",
    "loaded_at",
    "row_count",
    "metric_value",
    "threshold",
    "status",
)
_ALERT_SCHEMA = build_schema(
    load_id=LONG, check_name=TEXT, loaded_at=TIME, metric_value=DOUBLE
)


def _first_rows(rows: DataFrame) -> DataFrame:
    earliest_df = rows.groupBy("id").agg(F.expr("min((loaded_at, load_id)) AS first"))
    return earliest_df.select("id", "first.*")


def _aggregate_by_load(rows: DataFrame) -> DataFrame:
    return rows.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"), *sum_aggs(*_COUNTER_COLUMNS)
    )


class LoadChecks:
    """Check each load in a Bronze stream for null prices, out-of-range points and duplicate ids.

    ``results`` always reflects all rows processed so far. ``alerts`` records the first time a load
    fails a check, and keeps the alert even if late-arriving rows make the check pass.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        state_path = lake.path("state", "load_checks")
        self._first_rows = MergeOnReadTable(
            lake.spark, f"{state_path}/first_rows", _FIRST_SEEN_SCHEMA, _first_rows
        )
        self._loads = MergeOnReadTable(
            lake.spark, f"{state_path}/loads", _LOAD_SCHEMA, _aggregate_by_load
        )
        self.results = lake.monitoring("load_checks")
        self.alerts = BatchedTable(
            lake.spark, lake.path("monitoring", "load_alerts"), _ALERT_SCHEMA
        )

    def start(
        self, bronze_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        projected_df = bronze_df.select("id", "points", "price", "load_id", "loaded_at")
        return start_stream(
            projected_df, self._lake, "load_checks", self.apply, trigger_interval
        )

    def _new_first_rows(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Return ids whose earliest row is in this batch.

        ``ousted`` is the load that previously held the id's earliest row, if any.
        """
        candidates_df = pin(_first_rows(rows.filter("id IS NOT NULL")))
        existing_df = self._first_rows.look_up(
            candidates_df.select("id"), before=batch_id
        )
        return (
            candidates_df.join(
                existing_df.selectExpr("id", "(loaded_at, load_id) AS held"),
                "id",
                "left",
            )
            .filter("held IS NULL OR (loaded_at, load_id) < held")
            .selectExpr(*_FIRST_SEEN_SCHEMA.names, "held.load_id AS ousted")
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        with cached(rows):
            first_seen_df = pin(self._new_first_rows(rows, batch_id))
            counters_df = rows.selectExpr(
                "load_id",
                "loaded_at",
                "1 AS row_count",
                "if(price IS NULL, 1, 0) AS null_prices",
                f"if({checks.POINTS_OUT_OF_RANGE}, 1, 0) AS off_scale",
                "nvl2(id, 1, 0) AS rows_with_id",
                "0 AS first_rows",
            )
            # A late row can be the earliest for its id, making another load's row a duplicate.
            deltas_df = first_seen_df.selectExpr(
                "stack(2, load_id, 1, ousted, -1) AS (load_id, first_rows)"
            )
            totals_df = _aggregate_by_load(
                union_by_name(counters_df, deltas_df.dropna())
            )
            writes = {
                "first_rows": partial(self._first_rows.add, first_seen_df, batch_id),
                "loads": partial(self._loads.add, totals_df, batch_id),
            }
            run_concurrently(self._lake.spark, writes)
        self._publish(batch_id)

    def _publish(self, batch_id: str) -> None:
        evaluated_df = checks.evaluate_checks(
            self._loads.read(), LOAD_CHECKS, keep=_LOAD_SCHEMA.names
        )
        results_df = self.results.replace(evaluated_df.select(*_RESULT_COLUMNS))
        failed_df = results_df.filter(F.col("status") == checks.FAIL)
        new_alerts_df = failed_df.join(
            self.alerts.read(), ["load_id", "check_name"], "left_anti"
        )
        self.alerts.append(new_alerts_df, batch_id)


def _aggregate_hourly_bounds(load_times: DataFrame) -> DataFrame:
    """Return the min and max ``loaded_at`` of each clock hour, each with its ``row_count``."""
    bounds_df = load_times.groupBy(clock_hour("loaded_at")).agg(
        F.expr("array(min(loaded_at), max(loaded_at)) AS times")
    )
    boundary_loads_df = load_times.join(
        bounds_df.selectExpr("explode(times) AS loaded_at"), "loaded_at", "left_semi"
    )
    return boundary_loads_df.groupBy("loaded_at").agg(*sum_aggs("row_count"))


class IngestStallMonitor:
    """Detect gaps of more than ``max_hours`` between consecutive Bronze loads.

    A stall spans from the last load of one hour to the first load of another, so the state needs at
    most two rows per hour regardless of load count. A late row can still split or remove a stall.
    """

    def __init__(self, lake: Lake, max_hours: float = checks.FRESHNESS.threshold):
        self._lake = lake
        self._max_hours = max_hours
        schema = build_schema(loaded_at=TIME, row_count=LONG)
        self._times = MergeOnReadTable(
            lake.spark, lake.path("state", "stalls"), schema, _aggregate_hourly_bounds
        )
        self.table = lake.monitoring("ingest_stalls")

    def start(
        self, bronze_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            bronze_df.select("loaded_at"),
            self._lake,
            "stalls",
            self.apply,
            trigger_interval,
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        load_times = pin(rows.groupBy("loaded_at").agg(F.count("*").alias("row_count")))
        self._times.add(_aggregate_hourly_bounds(load_times), batch_id)
        stalls_df = with_load_gaps(self._times.read()).filter(
            F.col("gap_hours") > self._max_hours
        )
        self.table.replace(
            stalls_df.selectExpr(
                "previous_load AS stalled_since",
                "loaded_at AS resumed_at",
                "gap_hours",
                "row_count AS resumed_rows",
            )
        )
