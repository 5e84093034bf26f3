"""Fit a multiplicative Poisson model (district factor times group factor) to marginal totals.

Given the group factors, each district's factor follows from its total, so only the group factors
are estimated. They are kept in a DataFrame. Iterative proportional fitting (IPF) is cheap and
usually converges quickly, but stalls when the totals force a cell towards zero. The fit then
switches to Newton steps, each solved by conjugate gradients in a few passes over the cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit, try_divide

from caseledger.functions.arithmetic import coalesce_zero, sum_columns
from caseledger.operators.skew import join_dimension
from caseledger.sources.scratch import materialize

# Scaling all group factors equally leaves the fit unchanged, so the Hessian is singular. This ridge
# term keeps Newton steps finite.
_RIDGE = 1e-13


def fit_margins(cells_df: DataFrame, tolerance: float) -> DataFrame:
    """Add ``expected_faelle`` to materialized cells ``(krs, bev, anzahl, faelle)``.

    Iterates until expected and observed totals match: exactly for every district, and within the
    relative ``tolerance`` for every group.
    """
    if tolerance < 10 * _RIDGE:
        raise ValueError(f"A tolerance under {10 * _RIDGE} is lost in rounding.")
    groups_df = (
        cells_df.groupBy("bev")
        .agg(*sum_columns("faelle", "anzahl"))
        .filter("faelle > 0")
    )
    crude_rates_df = groups_df.selectExpr(
        "bev", "faelle AS observed", "faelle / anzahl AS factor"
    )
    groups_df = materialize(crude_rates_df)
    prev_max_error = math.inf
    use_ipf = True
    while True:
        weighted_df = join_dimension(cells_df, groups_df, ["bev"], "left", "krs")
        weight = F.col("anzahl") * F.col("factor")
        expected = coalesce_zero(
            weight
            * try_divide(_sum_over_district("faelle"), _sum_over_district(weight))
        )
        fitted_df = materialize(
            weighted_df.select(*cells_df.columns, expected.alias("expected_faelle"))
        )

        residuals_df = fitted_df.groupBy("bev").agg(
            expr("sum(faelle - expected_faelle) AS gap")
        )
        groups_df = materialize(groups_df.join(residuals_df, "bev"))
        max_error, sq_error = groups_df.agg(
            expr("max(abs(gap) / observed)"), _weighted_squared_error()
        ).first()
        if max_error is None or max_error <= tolerance:
            return fitted_df
        if not math.isfinite(sq_error):
            raise ArithmeticError(
                "The group factors left the range of floating-point numbers."
            )
        use_ipf = use_ipf and max_error < prev_max_error / 4
        prev_max_error = max_error
        if use_ipf:
            factor = expr("factor * observed / (observed - gap)")
            groups_df = groups_df.withColumn("factor", factor).drop("gap")
        else:
            groups_df = _newton_step(
                fitted_df,
                groups_df,
                sq_error,
                sq_error * max(min(max_error, 0.01), 1e-6),
            )


def _newton_step(
    fitted_df: DataFrame, groups_df: DataFrame, sq_error: float, target_sq_error: float
) -> DataFrame:
    """Update the group factors to reduce ``sq_error`` to ``target_sq_error``, to first order."""
    step = F.col("step")
    residual = F.col("gap")
    direction = F.col("heading")
    state_df = groups_df.withColumns(
        {"step": lit(0.0), "heading": residual / F.col("observed")}
    )
    while sq_error > target_sq_error:
        joined_df = join_dimension(
            fitted_df, state_df.select("bev", "heading"), ["bev"], "inner", "krs"
        )
        expected = F.col("expected_faelle")
        mean = try_divide(
            _sum_over_district(expected * direction), _sum_over_district(expected)
        )
        effects_df = joined_df.select(
            "bev", (expected * ((1 + _RIDGE) * direction - mean)).alias("effect")
        )
        state_df = materialize(
            state_df.join(effects_df.groupBy("bev").agg(*sum_columns("effect")), "bev")
        )

        step_size = (
            sq_error / state_df.agg(F.sum(direction * F.col("effect"))).first()[0]
        )
        updates = {
            "step": step + step_size * direction,
            "gap": residual - step_size * F.col("effect"),
        }
        state_df = state_df.withColumns(updates)
        prev_sq_error = sq_error
        sq_error = state_df.agg(_weighted_squared_error()).first()[0]
        next_direction = (
            residual / F.col("observed") + sq_error / prev_sq_error * direction
        )
        state_df = state_df.withColumn("heading", next_direction).drop("effect")

    # Damp the step to a range of at most 1 in log space, which guarantees a higher likelihood.
    step_range = state_df.agg(F.max(step) - F.min(step)).first()[0]
    factor = F.col("factor") * exp(step / max(step_range, 1.0))
    return state_df.select("bev", "observed", factor.alias("factor"))


def _sum_over_district(col: Column | str) -> Column:
    return F.sum(col).over(Window.partitionBy("krs"))


def _weighted_squared_error() -> Column:
    return expr("sum(gap * gap / observed)")
