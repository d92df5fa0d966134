"""Supplier scores adjusted for taster bias.

Points are modelled as the global mean plus a winery effect plus a taster effect, with a ridge
penalty on all effects. Given the taster effects, each winery effect has a closed form. Substituting
it leaves a system with one unknown per taster, which is solved by conjugate gradients on Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.measures import sum_aggs
from reviewlake.operators.joins import null_safe_join
from reviewlake.runtime import ConvergenceError, pin
from reviewlake.schemas import POINTS_IN_RANGE
from reviewlake.sources.star import Star


@dataclass(frozen=True)
class AdjustedScores:
    """``wineries`` holds raw and adjusted scores; ``tasters`` holds an ``effect`` per taster."""

    wineries: DataFrame
    tasters: DataFrame


def _fit_taster_effects(
    pair_stats: DataFrame,
    tasters: DataFrame,
    penalty: float,
    tolerance: float,
    max_rounds: int,
) -> DataFrame:
    def compute_absorbed(amounts: DataFrame) -> DataFrame:
        """Sum, per taster, the part of ``amount`` absorbed by the winery effects."""
        share = F.expr(f"coalesce(sum(amount), 0) / (sum(n) + {penalty}) AS share")
        shares = null_safe_join(
            pair_stats, amounts.groupBy("winery").agg(share), ["winery"]
        )
        return shares.groupBy("taster_key").agg(F.expr("sum(n * share) AS absorbed"))

    state = tasters.join(
        compute_absorbed(pair_stats.withColumnRenamed("excess", "amount")), "taster_key"
    )
    state = state.selectExpr(
        "taster_key",
        f"n + {penalty}D AS weight",
        "0D AS effect",
        "excess - absorbed AS residual",
        "0D AS direction",
    )
    state, prev_rho = pin(state), math.inf
    for _ in range(max_rounds):
        rho, residual_norm = state.selectExpr(
            "sum(residual * residual / weight)", "sqrt(sum(residual * residual))"
        ).first()
        # No eigenvalue of the system is below the penalty, which bounds the remaining error.
        if (residual_norm or 0) <= penalty * tolerance:
            return state.select("taster_key", "effect")
        direction = F.expr("residual / weight") + rho / prev_rho * F.col("direction")
        state = state.withColumn("direction", direction)
        weighted_directions = pair_stats.join(state, "taster_key", "left").withColumn(
            "amount", F.expr("n * direction")
        )
        state = state.join(compute_absorbed(weighted_directions), "taster_key")
        state = pin(
            state.withColumn("response", F.expr("weight * direction - absorbed"))
        )
        step_size = rho / state.selectExpr("sum(direction * response)").first()[0]
        updates = {
            "effect": F.col("effect") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("response"),
        }
        state = state.withColumns(updates).drop("absorbed", "response")
        prev_rho = rho
    raise ConvergenceError(
        f"the taster effects are not settled after {max_rounds} rounds"
    )


def adjust_for_assessors(
    star: Star,
    penalty: float = 5.0,
    tolerance: float = 1e-3,
    max_rounds: int = 500,
) -> AdjustedScores:
    """Fit winery and taster effects on the fact rows that have a winery and an in-range score.

    Rows with a null taster get no taster effect. Effects are within ``tolerance`` of the optimum.
    """
    pair_stats = pin(
        star.fact.filter(POINTS_IN_RANGE)
        .groupBy("wine_key", "taster_key")
        .agg(F.count("*").alias("n"), *sum_aggs("points"))
        .join(star.wine.filter("winery IS NOT NULL"), "wine_key")
        .groupBy("winery", "taster_key")
        .agg(*sum_aggs("n", "points"))
    )
    global_mean = pair_stats.selectExpr("sum(points) / sum(n)").first()[0] or 0.0
    pair_stats = pair_stats.withColumn(
        "excess", F.col("points") - F.col("n") * global_mean
    )
    tasters = (
        pair_stats.dropna(subset="taster_key")
        .groupBy("taster_key")
        .agg(*sum_aggs("n", "excess"))
    )
    taster_effects = _fit_taster_effects(
        pair_stats, tasters, penalty, tolerance, max_rounds
    )
    winery_effect = F.expr(
        f"sum(excess - n * coalesce(effect, 0)) / (sum(n) + {penalty})"
    )
    wineries = (
        pair_stats.join(taster_effects, "taster_key", "left")
        .groupBy("winery")
        .agg(
            F.sum("n").alias("review_count"),
            F.expr("sum(points) / sum(n) AS avg_points"),
            (winery_effect + global_mean).alias("adjusted_points"),
        )
    )
    return AdjustedScores(wineries, taster_effects)
