"""Absorption probabilities: how likely a Markov chain is to reach a target before exiting.

Solves (I - Q) x = b, where Q holds the observed transition probabilities and b the probabilities
of moving directly to the target. Following walks would take one iteration per transition, and bot
walks can be very long. GMRES (Saad and Schultz, 1986) needs about one iteration per region that
traps walks, regardless of how long they stay. Its vectors are columns of a table with one row per
step, and only their inner products are collected to the driver.

GMRES would also need one iteration per step of a linear path, such as a long paginated list. If
convergence stalls, these paths are therefore eliminated and it solves the reduced chain.

All GMRES vectors are exactly 0 for steps that cannot reach the target, and so is the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions.arrays import dot, last_item
from snapweave.functions.numbers import sum_where
from snapweave.operators.network.elimination import reduce_chain, with_eliminated_steps
from snapweave.operators.sizing import bind_to_session, save_sized, with_sized_shuffle
from snapweave.operators.skew import RepeatedJoin, lookup_join
from snapweave.scratch import MaterializedResult, discard, materialize

# Convergence has stalled unless the residual falls to this fraction within this many iterations.
_HEADWAY = 0.5
_HEADWAY_PASSES = 10

# Maximum Krylov basis size for the first GMRES cycle. Doubles whenever a cycle reaches the limit.
_FIRST_BASIS = 40

# After a cycle converges, the minimum scale shrinks by this factor to resolve smaller values.
_ZOOM = 1e-8

# Relative magnitudes below _NOISE are rounding error; probabilities below _UNDERFLOW underflow.
_NOISE = 1e-12
_UNDERFLOW = 1e-290


class _ConvergenceStalled(Exception):
    """Raised when the initial solve converges too slowly."""


def _normalize_transitions(
    transitions: DataFrame, sized_by: MaterializedResult
) -> MaterializedResult:
    """Normalize ``chance`` to sum to 1 per step. Drop self-loops, which don't affect the result."""
    outgoing = transitions.where(
        ~F.col("step").eqNullSafe(F.col("next_step")) & (F.col("chance") > 0)
    )
    totals = outgoing.groupBy("step").agg(F.sum("chance").alias("total"))
    probability = (F.col("chance") / F.col("total")).alias("chance")
    joined = lookup_join(outgoing, totals, ["step"], sized_by=sized_by)
    return materialize(joined.select("step", "next_step", probability))


def _with_image(steps: DataFrame, vector: Column, by_next: RepeatedJoin) -> DataFrame:
    """Add ``image``, the matrix-vector product of (I - Q) and ``vector``."""
    values = steps.select(F.col("step").alias("next_step"), vector.alias("there"))
    weighted_sum = F.sum(F.col("chance") * F.col("there")).alias("onward")
    joined = steps.join(
        by_next.join(values).groupBy("step").agg(weighted_sum), "step", "left"
    )
    return joined.withColumn("image", vector - F.zeroifnull("onward")).drop("onward")


def _checked(steps: DataFrame, rtol: float) -> MaterializedResult:
    """Materialize an estimate with its ``residual`` (from ``image``); count unconverged steps."""
    value = F.col("value")
    residual = F.col("residual")
    return materialize(
        steps.select(
            "step",
            "direct",
            value,
            (F.col("direct") - F.col("image")).alias("residual"),
        ),
        unsure=F.count_if(F.abs(residual) > rtol * value + _UNDERFLOW),
    )


def _solve_least_squares(
    hessenberg: np.ndarray, norms: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the basis coefficients for updating the estimate, and the resulting residual norm."""
    matrix = norms[:, None] * hessenberg / norms[:-1]
    rhs = norms * np.eye(1, len(norms))[0]
    coeffs = np.linalg.lstsq(matrix, rhs)[0]
    return np.append(coeffs / norms[:-1], 0), np.linalg.norm(rhs - matrix @ coeffs)


def _run_gmres_cycle(
    estimate: MaterializedResult,
    scale: Column,
    by_next: RepeatedJoin,
    rtol: float,
    basis_size: int,
    patient: bool,
) -> tuple[MaterializedResult, int]:
    """Run one GMRES cycle and return the updated estimate and the iteration count.

    Each step's error is measured relative to its ``scale``. An iteration multiplies the latest
    ``basis`` vector and computes all inner products in the same job. Projecting with the computed
    Gram matrix keeps rounding errors from accumulating.
    """
    initial_basis = F.array(F.col("residual") / scale).alias("basis")
    steps = estimate.rows.select(
        "step", "direct", "value", scale.alias("scale"), initial_basis
    )
    gram, hessenberg = np.zeros((2, basis_size + 1, basis_size + 1))
    current = estimate
    residuals = [np.inf] * _HEADWAY_PASSES
    for size in range(1, basis_size + 1):
        steps = _with_image(steps, last_item("basis") * F.col("scale"), by_next)
        inner_products = {
            name: F.expr(
                f"array({', '.join(f'sum(basis[{n}] * {other})' for n in range(size))})"
            )
            for name, other in {
                "newest": f"basis[{size - 1}]",
                "image": "image / scale",
            }.items()
        }
        previous = current
        current = materialize(steps, **inner_products)
        previous.discard()

        gram[size - 1, :size] = gram[:size, size - 1] = current.figures["newest"]
        norms = np.sqrt(gram.diagonal()[:size])
        coeffs, residual_norm = _solve_least_squares(
            hessenberg[:size, : size - 1], norms
        )
        basis_exhausted = norms[-1] < _NOISE or size == basis_size
        if size > 1 and (
            basis_exhausted or residual_norm < max(rtol / 100, _NOISE * norms[0])
        ):
            break
        if not patient and residual_norm > _HEADWAY * residuals[-_HEADWAY_PASSES]:
            current.discard()
            raise _ConvergenceStalled
        residuals.append(residual_norm)
        cosines = gram[:size, :size] / np.outer(norms, norms)
        projection = (
            np.linalg.lstsq(cosines, current.figures["image"] / norms)[0] / norms
        )
        hessenberg[: size + 1, size - 1] = [*projection, norms[-1]]
        next_vector = (
            F.col("image") / F.col("scale") - dot("basis", F.lit(projection))
        ) / norms[-1]
        steps = current.rows.withColumn(
            "basis", F.array_append("basis", next_vector)
        ).drop("image")

    value = F.col("value") + F.col("scale") * dot("basis", F.lit(coeffs))
    steps = current.rows.select("step", "direct", value.alias("value"))
    updated_estimate = _checked(_with_image(steps, F.col("value"), by_next), rtol)
    current.discard()
    return updated_estimate, size


def _solve_with_gmres(
    chain: MaterializedResult, target: str, rtol: float, patient: bool
) -> DataFrame:
    """Solve for each step's ``value`` to a relative residual of at most ``rtol``.

    Unless ``patient`` is set, raise ``_ConvergenceStalled`` if progress stalls or the solve has
    not converged after one full cycle's worth of iterations.
    """
    direct_probability = sum_where(F.col("next_step") == target, "chance").alias(
        "direct"
    )
    initial_guess = {"value": F.lit(0.0), "image": F.lit(0.0)}
    estimate = _checked(
        chain.rows.groupBy("step").agg(direct_probability).withColumns(initial_guess),
        rtol,
    )
    min_scale = 1.0
    basis_size = _FIRST_BASIS
    total_iterations = 0
    with RepeatedJoin(chain, ["next_step"]) as by_next:
        while estimate.figures["unsure"]:
            if min_scale < _UNDERFLOW * _NOISE:
                raise ArithmeticError("rounding errors are larger than the tolerance")
            if not patient and total_iterations >= _FIRST_BASIS:
                estimate.discard()
                raise _ConvergenceStalled
            scale = F.greatest(F.abs("value") + F.abs("residual"), F.lit(min_scale))
            estimate, iterations = _run_gmres_cycle(
                estimate, scale, by_next, rtol, basis_size, patient
            )
            total_iterations += iterations
            if iterations == basis_size:
                basis_size *= 2
            else:
                min_scale *= _ZOOM
    return estimate.rows.select("step", "value")


def _solve_absorption_probabilities(
    chain: MaterializedResult, target: str, rtol: float
) -> DataFrame:
    try:
        return _solve_with_gmres(chain, target, rtol, patient=False)
    except _ConvergenceStalled:
        reduced, eliminated = reduce_chain(chain)
    values = with_eliminated_steps(
        _solve_with_gmres(reduced, target, rtol, patient=True), eliminated, target
    )
    discard(reduced, *eliminated)
    return values


def reach_probabilities(
    transitions: DataFrame, target: str, tolerance: float = 1e-3
) -> DataFrame:
    """Return each step's ``n_moves``, ``exit_share`` and ``probability`` of reaching ``target``.

    ``transitions`` counts ``n_moves`` from ``step`` to ``next_step``, which is null for an exit. A
    probability is 0 exactly when the target is unreachable. Its relative error is at most the
    per-transition error times the mean length of walks that reach the target. It is therefore
    within ``tolerance`` unless that length exceeds the total number of observed transitions, or
    one billion at the default tolerance.
    """
    materialized = save_sized(transitions, total=F.sum("n_moves"))
    transition_counts = with_sized_shuffle(materialized.rows, materialized.count)
    from_non_target = transition_counts.where(F.col("step") != target)
    chain = _normalize_transitions(
        from_non_target.withColumn("chance", F.col("n_moves")), sized_by=materialized
    )
    values = _solve_absorption_probabilities(
        chain, target, max(tolerance / (materialized.figures["total"] or 1), _NOISE)
    )
    chain.discard()
    exits = sum_where(F.col("next_step").isNull(), "n_moves")
    estimate = F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0))
    steps = materialize(
        transition_counts.groupBy("step")
        .agg(
            F.sum("n_moves").alias("n_moves"),
            (exits / F.sum("n_moves")).alias("exit_share"),
        )
        .join(values, "step", "left")
        .withColumn(
            "probability", F.when(F.col("step") == target, 1.0).otherwise(estimate)
        )
        .drop("value")
    )
    materialized.discard()
    return bind_to_session(steps.rows, transitions.sparkSession)
