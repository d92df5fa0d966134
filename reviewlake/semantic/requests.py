"""Run ranking queries against the semantic model, individually or in bulk."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.ranking import (
    ascending,
    descending,
    top_rows,
    with_row_number,
)
from reviewlake.semantic.model import SemanticModel
from reviewlake.sources.star import Star


@dataclass(frozen=True)
class Request:
    """A query ranking ``dimensions`` groups with at least ``min_reviews`` by ``order_metric``."""

    dimensions: tuple[str, ...]
    order_metric: str
    filters: Mapping[str, str] = field(default_factory=dict)
    min_reviews: int = 1
    row_limit: int | None = None
    lowest_first: bool = False


def execute_request(model: SemanticModel, star: Star, request: Request) -> DataFrame:
    """Run one request and return its groups with all metrics, numbered by ``row_no``."""
    metric = model.metric(request.order_metric)
    groups = model.query(star, request.dimensions, where=request.filters)
    groups = groups.filter(F.col("review_count") >= request.min_reviews)
    direction = ascending if request.lowest_first else descending
    order = [*direction(metric.name), *ascending(*request.dimensions)]
    if request.row_limit is None:
        ranked = with_row_number(groups, [], order, "row_no")
    else:
        ranked = top_rows(groups, order, request.row_limit, "row_no")
    return ranked.select("row_no", *groups.columns)


def validate_requests(model: SemanticModel, requests: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each request's validation error, or null if it is valid."""

    def is_unknown(name: Column, definitions: tuple) -> Column:
        return name.isNull() | ~name.isin(
            [definition.name for definition in definitions]
        )

    def has_unknown_dimension(column: str) -> Column:
        return F.exists(column, lambda name: is_unknown(name, model.dimensions))

    problem = (
        F.when(F.isnull("dimensions"), "no structured form")
        .when(is_unknown(F.col("order_metric"), model.metrics), "unknown metric")
        .when(has_unknown_dimension("dimensions"), "unknown dimension")
        .when(
            has_unknown_dimension("filters.dimension"), "filter on an unknown dimension"
        )
    )
    return requests.withColumn("problem", problem)


def _column_by_name_sql(name_expr: str, columns: list[str], cast_type: str) -> str:
    """Build a SQL expression that selects and casts the column named by ``name_expr``."""
    cases = "".join(
        f"WHEN '{column}' THEN {cast_type}({column}) " for column in columns
    )
    return f"CASE {name_expr} {cases}END" if cases else f"{cast_type}(NULL)"


def execute_requests(
    model: SemanticModel, star: Star, requests: DataFrame
) -> DataFrame:
    """Run all valid saved requests with a single scan of the fact table.

    A request's ``shape`` is the set of dimensions it filters on. The model bounds the number of
    shapes, so each cell can be exploded into one join key per shape in use and equi-joined to any
    number of requests. Requests with the same filters and dimensions share an aggregation. Results
    are ranked by descending metric, unless the optional ``lowest_first`` column is true.
    """
    if "lowest_first" not in requests.columns:
        requests = requests.withColumn("lowest_first", F.lit(False))
    valid_requests = (
        validate_requests(model, requests)
        .filter("problem IS NULL")
        .withColumn(
            "filters", F.expr("sort_array(array_distinct(coalesce(filters, array())))")
        )
        .withColumns(
            {"shape": F.col("filters.dimension"), "wanted": F.col("filters.equal_to")}
        )
        # Drop requests that can never match: a null filter value, or two values for one dimension.
        .filter("array_size(array_compact(wanted)) = array_size(wanted)")
        .filter("array_size(array_distinct(shape)) = array_size(shape)")
    )
    usage = valid_requests.selectExpr(
        "collect_set(shape) AS shapes",
        "flatten(collect_set(sort_array(array_union(dimensions, shape)))) AS dimensions",
    ).first()
    dimensions = sorted(set(usage.dimensions))
    join_keys = (
        F.struct(
            F.lit(shape).cast("array<string>").alias("shape"),
            F.array(*shape).cast("array<string>").alias("wanted"),
        )
        for shape in usage.shapes or [[]]
    )
    metrics = [metric.name for metric in model.metrics]
    values = F.expr(
        f"transform(dimensions, name -> {_column_by_name_sql('name', dimensions, 'string')})"
    )
    query_keys = ["shape", "wanted", "dimensions"]
    groups = (
        model.cells(star, dimensions)
        .select("*", F.inline(F.array(*join_keys)))
        .join(valid_requests.select(query_keys).distinct(), ["shape", "wanted"])
        .withColumn("dimension_values", values)
        .groupBy(*query_keys, "dimension_values")
        .agg(*model.aggregates())
        .join(valid_requests, query_keys)
        .filter("min_reviews IS NULL OR review_count >= min_reviews")
    )
    metric = F.expr(_column_by_name_sql("order_metric", metrics, "double"))
    order = [
        *descending(F.when(F.col("lowest_first"), -metric).otherwise(metric)),
        F.expr("transform(dimension_values, value -> (value IS NULL, value))"),
    ]
    return (
        with_row_number(groups, ["request_id"], order, "row_no")
        .filter("row_limit IS NULL OR row_no <= row_limit")
        .select("request_id", "row_no", "dimension_values", *metrics)
    )
