"""Semantic model exposing the star schema's facts, dimensions and metrics by business name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.schemas import FACT_TABLE, STAR_SCHEMAS
from reviewlake.sources.star import RELATIONSHIPS, Relationship, Star


class UnknownFieldError(ValueError):
    """Raised when a field or metric name is not declared in the model."""


@dataclass(frozen=True)
class Field:
    """A star schema column. ``synonyms`` are its aliases in natural-language questions."""

    name: str
    table: str
    definition: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Metric:
    """The average of a fact column, or the fact row count if ``average_of`` is ``None``."""

    name: str
    average_of: str | None
    definition: str
    synonyms: tuple[str, ...] = ()

    @property
    def formula(self) -> str:
        """SQL expression that computes the metric from the output of ``SemanticModel.cells``."""
        fact = self.average_of
        return (
            f"try_divide(sum({fact}_sum), sum({fact}_count))"
            if fact
            else "sum(fact_rows)"
        )

    def over_cells(self) -> Column:
        return F.expr(self.formula).alias(
            self.name, metadata={"comment": self.definition}
        )


Named = TypeVar("Named", Field, Metric)


def _resolve_fields(
    names: Iterable[str] | None, fields: Sequence[Named]
) -> list[Named]:
    by_name = {field.name: field for field in fields}
    try:
        return list(fields) if names is None else [by_name[name] for name in names]
    except KeyError as error:
        raise UnknownFieldError(f"{error} is not one of {', '.join(by_name)}") from None


@dataclass(frozen=True)
class SemanticModel:
    """Declares tables, keys and relationships so that requests do not have to specify joins.

    Left joins preserve every fact row: a null or unmatched foreign key yields null for all
    attributes joined through it. Only the tables that a request needs are read.
    """

    name: str
    primary_keys: Mapping[str, str]
    relationships: tuple[Relationship, ...]
    facts: tuple[Field, ...]
    dimensions: tuple[Field, ...]
    metrics: tuple[Metric, ...]

    def route(self, fields: Iterable[Field]) -> list[Relationship]:
        """Return the join path from the fact table to ``fields``, nearest relationship first."""

        def get_join_path(table: str) -> list[Relationship]:
            rel = next((rel for rel in self.relationships if rel.parent == table), None)
            return [*get_join_path(rel.child), rel] if rel else []

        return list(
            dict.fromkeys(rel for field in fields for rel in get_join_path(field.table))
        )

    def _follow(
        self, star: Star, df: DataFrame, table: str, join_path: list[Relationship]
    ) -> DataFrame:
        """Join along ``join_path``, outriggers first, so the fact table joins each branch once."""
        for rel in join_path:
            if rel.child == table:
                parent_df = self._follow(
                    star, star.table(rel.parent), rel.parent, join_path
                )
                df = df.join(parent_df, rel.key, "left")
        return df

    def view(self, star: Star, fields: Sequence[str] | None = None) -> DataFrame:
        """Return one denormalized row per fact with its key and ``fields`` (default: all)."""
        selected_fields = _resolve_fields(fields, self.facts + self.dimensions)
        commented_columns = (
            F.col(f.name).alias(f.name, metadata={"comment": f.definition})
            for f in selected_fields
        )
        joined_df = self._follow(
            star, star.fact, FACT_TABLE, self.route(selected_fields)
        )
        return joined_df.select(self.primary_keys[FACT_TABLE], *commented_columns)

    def foreign_keys(self, fields: Iterable[Field]) -> list[str]:
        """Return the fact table foreign keys needed to join to ``fields``."""
        return [rel.key for rel in self.route(fields) if rel.child == FACT_TABLE]

    def partial_sums(self) -> list[str]:
        """Return SQL expressions for the partial aggregates that all metrics are computed from."""
        agg_exprs = ["count(*) AS fact_rows"]
        for name in (fact.name for fact in self.facts):
            agg_exprs += [
                f"sum(double({name})) AS {name}_sum",
                f"count({name}) AS {name}_count",
            ]
        return agg_exprs

    def cells(self, star: Star, dimensions: Iterable[str] | None = None) -> DataFrame:
        """Pre-aggregate facts by foreign key, then join the requested dimensions."""
        fields = _resolve_fields(dimensions, self.dimensions)
        partial_aggs = star.fact.groupBy(*self.foreign_keys(fields)).agg(
            *map(F.expr, self.partial_sums())
        )
        return self._follow(
            star, partial_aggs.filter("fact_rows > 0"), FACT_TABLE, self.route(fields)
        )

    def metric(self, name: str) -> Metric:
        return _resolve_fields([name], self.metrics)[0]

    def aggregates(self, metrics: Sequence[str] | None = None) -> list[Column]:
        """Return aggregate expressions over ``cells`` for ``metrics`` (default: all)."""
        return [
            metric.over_cells() for metric in _resolve_fields(metrics, self.metrics)
        ]

    def query(
        self,
        star: Star,
        dimensions: Sequence[str] = (),
        metrics: Sequence[str] | None = None,
        where: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Aggregate metrics by dimensions after applying the equality filters in ``where``."""
        partial_aggs = self.cells(star, [*dimensions, *(where or ())])
        for dimension, value in (where or {}).items():
            partial_aggs = partial_aggs.filter(F.col(dimension) == value)
        return partial_aggs.groupBy(*dimensions).agg(*self.aggregates(metrics))

    def breakdowns(
        self,
        star: Star,
        dimensions: Sequence[str] | None = None,
        metrics: Sequence[str] | None = None,
    ) -> DataFrame:
        """Aggregate metrics by each dimension separately, in a single scan of the fact table."""
        names = [field.name for field in _resolve_fields(dimensions, self.dimensions)]
        dimension_values = F.create_map(
            *(expr for name in names for expr in (F.lit(name), F.col(name)))
        )
        return (
            self.cells(star, names)
            .select(
                "*",
                F.explode(dimension_values).alias("dimension_name", "dimension_value"),
            )
            .groupBy("dimension_name", "dimension_value")
            .agg(*self.aggregates(metrics))
        )

    def definitions(self) -> list[tuple[str, str, str]]:
        """Return a ``(kind, name, definition)`` tuple for each element of the model."""
        rows = [
            ("table", table, f"Keyed by {key}")
            for table, key in self.primary_keys.items()
        ]
        for rel in self.relationships:
            rows.append(
                ("relationship", rel.name, f"Many {rel.child} to one {rel.parent}")
            )
        fields_by_kind = {
            "fact": self.facts,
            "dimension": self.dimensions,
            "metric": self.metrics,
        }
        rows += [
            (kind, field.name, field.definition)
            for kind in fields_by_kind
            for field in fields_by_kind[kind]
        ]
        return rows


REVIEW_MODEL = SemanticModel(
    name="review_analytics",
    primary_keys={table: schema.names[0] for table, schema in STAR_SCHEMAS.items()},
    relationships=RELATIONSHIPS,
    facts=(
        Field("price", FACT_TABLE, "What one bottle costs, in dollars"),
        Field(
            "points",
            FACT_TABLE,
            "The taster's quality score, meant to run from 80 to 100",
        ),
    ),
    dimensions=(
        Field(
            "variety",
            "dim_wine",
            "The grape or blend",
            ("varieties", "category", "categories"),
        ),
        Field(
            "winery",
            "dim_wine",
            "The supplier",
            ("wineries", "supplier", "suppliers", "who"),
        ),
        Field(
            "designation", "dim_wine", "The supplier's product line", ("designations",)
        ),
        Field(
            "country_name",
            "dim_country",
            "The sourcing country",
            ("country", "countries"),
        ),
        Field(
            "province", "dim_region", "The province or state of origin", ("provinces",)
        ),
        Field("region_1", "dim_region", "The growing district", ("region", "regions")),
        Field("region_2", "dim_region", "The wider growing area"),
    ),
    metrics=(
        Metric(
            "avg_points",
            "points",
            "Mean score of the scored reviews",
            ("quality", "rated"),
        ),
        Metric(
            "avg_price",
            "price",
            "Mean price of the priced reviews",
            ("dearest", "expensive"),
        ),
        Metric(
            "review_count",
            None,
            "Reviews received, repeats included",
            ("reviewed", "many"),
        ),
    ),
)
