"""Publish the lake to the SQL catalog as documented databases and views with stable names."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame

from reviewlake.plans.checks import CheckLog
from reviewlake.plans.gold import GOLD_TABLES
from reviewlake.plans.governance import (
    BRONZE_PII_COLUMNS,
    IDENTITY_POLICY,
    TASTER_PII_COLUMNS,
    MaskingPolicy,
)
from reviewlake.runtime import run_concurrently
from reviewlake.schemas import FACT_TABLE
from reviewlake.semantic.model import REVIEW_MODEL, SemanticModel
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import Table, schema_alignment_exprs

LAYER_COMMENTS = {
    "bronze": "Records as received, with the tasters' identities masked.",
    "silver": "The review star: one fact table, four dimensions, and the semantic views over them.",
    "gold": "Finished reports. Dashboards and analysts start here.",
    "monitoring": "The results of the quality checks.",
    "restricted": "The stored files, and personal data unmasked. Only the owner may read them.",
}
TABLE_COMMENTS = {
    "reviews": "One row per received record, repeats included.",
    FACT_TABLE: "One row per review, so that its price and score add up along any dimension.",
    "dim_country": "Sourcing countries.",
    "dim_region": "Provinces and growing areas, each within its country.",
    "dim_taster": "Assessors. Name and handle are personal data, masked for all but the owner.",
    "dim_wine": "Products: variety, winery and designation.",
    "winery_metrics": "Volume, quality and price per supplier, ranked within its country.",
    "price_band_metrics": "Volume, quality and price per price band and country.",
    "top_wines": "The best reviews per country, variety and price band.",
    "check_log": "One row per quality check and day.",
}
MASKED_COLUMNS = {
    ("bronze", "reviews"): BRONZE_PII_COLUMNS,
    ("silver", "dim_taster"): TASTER_PII_COLUMNS,
}

_GRAIN_COMMENT = (
    "The dimensions of this row in alphabetical order, parted by a comma and a space"
)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def grain_name(dimensions) -> str:
    """Return the metrics view's ``grain`` label for these dimensions (``''`` for the grand total)."""
    return ", ".join(sorted(dimensions))


class Catalog:
    """Exposes a lake's layers as the databases ``<prefix>_bronze``, ``<prefix>_silver``, etc.

    Each table is a view over external tables that point only to its committed directories. Once
    published, the view is repointed to new external tables on every commit through this ``lake``.
    Sessions sharing the catalog see committed writes immediately, without a refresh, and never
    see partial writes. The catalog does not own any data files.
    """

    def __init__(
        self,
        lake: Lake,
        prefix: str,
        policy: MaskingPolicy = IDENTITY_POLICY,
        model: SemanticModel = REVIEW_MODEL,
    ):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", prefix):
            raise ValueError(f"not usable in a database name: {prefix!r}")
        self._lake = lake
        self._prefix = prefix
        self._policy = policy
        self._model = model
        self._tables = {
            ("bronze", "reviews"): lake.bronze,
            **{("silver", name): table for name, table in lake.silver.items()},
            **{("gold", name): lake.gold(name) for name in GOLD_TABLES},
            ("monitoring", "check_log"): CheckLog(lake),
        }
        self._in_use: dict[str, list[str]] = {}

    def name_of(self, layer: str, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self._prefix}_{layer}.{name}"

    def read(self, layer: str, name: str, role: str | None = None) -> DataFrame:
        """Read a published table, with PII masked unless ``role`` is the policy owner."""
        use_unmasked = (layer, name) in MASKED_COLUMNS and role == self._policy.owner
        return self._lake.spark.table(
            self.name_of("restricted" if use_unmasked else layer, name)
        )

    def publish(self) -> Catalog:
        """Publish the tables, the semantic view and the metrics view."""
        return self.publish_tables().publish_view().publish_metrics()

    def publish_tables(
        self, layers: Collection[str] = tuple(LAYER_COMMENTS)
    ) -> Catalog:
        """Publish ``layers`` and subscribe to future commits. Gold tables appear once written."""
        for layer, comment in LAYER_COMMENTS.items():
            self._lake.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._prefix}_{layer} COMMENT {_quote_sql_string(comment)}"
                f" LOCATION {_quote_sql_string(self._lake.path('catalog', layer))}"
            )
        self._tables = {
            key: table for key, table in self._tables.items() if key[0] in layers
        }
        steps = {
            "/".join(key): partial(self._publish_table, *key) for key in self._tables
        }
        run_concurrently(self._lake.spark, steps)
        self._lake.watchers[f"catalog {self._prefix}"] = self._publish_table
        return self

    def publish_view(self) -> Catalog:
        """Publish the ``<model>`` view (one row per fact) and the ``<model>_definitions`` view."""
        model = self._model
        columns = {model.primary_keys[FACT_TABLE]: "The key of the fact"}
        columns |= {
            field.name: field.definition for field in model.facts + model.dimensions
        }
        from_clause = self._with_dimensions(self.name_of("silver", FACT_TABLE))
        self._define_documented(
            model.name, columns, f"SELECT {', '.join(columns)} FROM {from_clause}"
        )

        values_sql = ", ".join(
            f"({', '.join(map(_quote_sql_string, row))})" for row in model.definitions()
        )
        columns = {
            "kind": "What is declared",
            "name": "Its name",
            "definition": "What it means",
        }
        self._define_documented(
            f"{model.name}_definitions", columns, f"VALUES {values_sql}"
        )
        return self

    def publish_metrics(self) -> Catalog:
        """Publish the ``<model>_metrics`` view, with metrics for every combination of dimensions.

        Select a grain with e.g. ``WHERE grain = 'country_name, winery'``. The filter is pushed below
        the aggregation, so only the selected grains are computed, in one scan of the fact table.
        """
        model = self._model
        dim_names = [field.name for field in model.dimensions]
        grains = (
            f"({_quote_sql_string(grain_name(grain))}, {', '.join(str(name in grain) for name in dim_names)})"
            for size in range(len(dim_names) + 1)
            for grain in combinations(dim_names, size)
        )
        group_keys = ", ".join(model.foreign_keys(model.dimensions))
        from_clause = self._with_dimensions(
            f"(SELECT {group_keys}, {', '.join(model.partial_sums())}"
            f" FROM {self.name_of('silver', FACT_TABLE)} GROUP BY {group_keys})"
        )
        select_exprs = [f"if(by_{name}, {name}, NULL) AS {name}" for name in dim_names]
        select_exprs += [
            f"{metric.formula} AS {metric.name}" for metric in model.metrics
        ]
        columns = {
            field.name: field.definition for field in model.dimensions + model.metrics
        }
        self._define_documented(
            f"{model.name}_metrics",
            {"grain": _GRAIN_COMMENT} | columns,
            f"SELECT grain, {', '.join(select_exprs)} FROM {from_clause}"
            f" LATERAL VIEW inline(array({', '.join(grains)})) grains"
            f" AS grain, {', '.join(f'by_{name}' for name in dim_names)} GROUP BY ALL",
        )
        return self

    def _with_dimensions(self, fact_relation: str) -> str:
        relationships = self._model.route(self._model.dimensions)
        joins = (
            f"LEFT JOIN {self.name_of('silver', r.parent)} USING ({r.key})"
            for r in relationships
        )
        return " ".join([fact_relation, *joins])

    def _define_documented(
        self, name: str, columns: dict[str, str], query: str
    ) -> None:
        column_ddl = ", ".join(
            f"{col} COMMENT {_quote_sql_string(comment)}"
            for col, comment in columns.items()
        )
        view = self.name_of("silver", name)
        self._lake.spark.sql(f"CREATE OR REPLACE VIEW {view} ({column_ddl}) AS {query}")

    def _publish_table(self, layer: str, name: str) -> None:
        table = self._tables.get((layer, name))
        if table is None or (isinstance(table, Table) and not table.exists()):
            return
        schema = table.schema
        masked_columns = MASKED_COLUMNS.get((layer, name))
        external_tables = {
            f"files_{name}_{uuid.uuid4().hex[:12]}": path for path in table.sources()
        }
        for table_name, path in external_tables.items():
            self._lake.spark.sql(
                f"CREATE TABLE {self.name_of('restricted', table_name)} ({schema.toDDL()}) USING parquet"
                f" OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_sql_string(path)}"
            )
        scans = (
            f"SELECT * FROM {self.name_of('restricted', table_name)}"
            for table_name in external_tables
        )
        query = (
            " UNION ALL ".join(scans)
            or f"SELECT {', '.join(schema_alignment_exprs((), schema))} LIMIT 0"
        )
        if masked_columns:
            self._define("restricted", name, query)
            mask = _quote_sql_string(self._policy.mask)
            select_exprs = (
                f"{mask} AS `{c}`" if c in masked_columns else f"`{c}`"
                for c in schema.names
            )
            query = f"SELECT {', '.join(select_exprs)} FROM ({query})"
        self._define(layer, name, query)

        # Retain the previous external tables for one more commit: a concurrent reader may have
        # just resolved the old view definition.
        retained, self._in_use[name] = [
            *external_tables,
            *self._in_use.get(name, []),
        ], list(external_tables)
        for table_name in self._entries("restricted", f"files_{name}_*") - set(
            retained
        ):
            self._lake.spark.sql(f"DROP TABLE {self.name_of('restricted', table_name)}")

    def _entries(self, layer: str, pattern: str) -> set[str]:
        tables = self._lake.spark.sql(
            f"SHOW TABLES IN {self._prefix}_{layer} LIKE '{pattern}'"
        )
        return {row.tableName for row in tables.collect() if not row.isTemporary}

    def _define(self, layer: str, name: str, query: str) -> None:
        """Create or update a view. Uses ALTER VIEW because replacing a view briefly drops it."""
        view = self.name_of(layer, name)
        comment = _quote_sql_string(TABLE_COMMENTS[name])
        view_exists = self._entries(layer, name)
        ddl_prefix = (
            f"ALTER VIEW {view}"
            if view_exists
            else f"CREATE VIEW {view} COMMENT {comment}"
        )
        self._lake.spark.sql(f"{ddl_prefix} AS {query}")
