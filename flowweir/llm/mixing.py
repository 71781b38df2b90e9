"""Mix data sources to target weights using entropy balancing (Hainmueller, 2012).

Sampling rates minimize the KL divergence from sampling every token once, subject to meeting each source's token
target and preserving the corpus means of selected covariates. The rates have the form
``min(max_repeats, exp(tilt + slopes . covariates))``, where ``tilt`` is a per-source intercept. Tilts and slopes
are fitted by minimizing the convex dual.
"""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.functions.numeric import zero_if_null
from flowweir.llm.joins import join_by_size
from flowweir.operators.joins import Salting
from flowweir.operators.ordered import running_totals, with_row_number
from flowweir.sources.storage import checkpoint_table, scratch_tables

TOLERANCE = 1e-6
MAX_ITERATIONS = 100
# Ridge penalty on the slopes. Relaxes the mean constraints, which the source targets can make infeasible.
REGULARIZATION = 0.02
# Maximum slope change per iteration, and iterations before the slopes are frozen. Tilts then converge monotonically.
SLOPE_STEP, SLOPE_ITERATIONS = 0.5, 10
# Exponents are clipped so that sums of rates stay finite. Beyond this bound, a rate is effectively 0 or capped.
MAX_EXPONENT = 300.0

Materializer = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace (space, and tab through carriage return)."""
    return zero_if_null(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    numbered = with_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    return numbered.select(
        "source", F.lit(list(cycle))[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    token_fraction: float = 1.0,
    max_repeats: int = 3,
    preserve: Sequence[Column] = (),
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row, given its ``doc_id``, ``source`` and ``size`` in tokens.

    A budget of ``token_fraction`` of all tokens is allocated to sources by ``weight``. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed by weight. The token-weighted means of
    the ``preserve`` expressions stay close to the corpus means, as far as the targets allow. The result has the
    three input columns plus ``source_size``, ``target``, ``rate`` and an integer ``copies``. Each source is within
    half a document of its target, and the result is deterministic for a given seed.

    Null is treated as a regular source, and sources without a weight are not sampled. Null sizes are treated as 0,
    and rows of size 0 are not sampled. Null covariates are imputed with the mean. Duplicate rows are planned
    separately.
    """
    covariates = [f"covariate_{index}" for index in range(len(preserve))]
    df = documents.select(
        "doc_id",
        _source_join_key(),
        zero_if_null("size").cast("long").alias("size"),
        *(
            value.cast("double").alias(name)
            for value, name in zip(preserve, covariates)
        ),
    )
    weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    with scratch_tables(documents.sparkSession) as materialize:
        df = _standardize(materialize(df), covariates)
        sizes = df.groupBy("stratum").agg(F.sum("size").alias("source_size"))
        sources = materialize(
            sizes.join(weights, "stratum", "left").fillna({"weight": 0.0})
        )
        salting = Salting.measure(df, ["stratum"])
        rates = _fit_sampling_rates(
            df,
            _with_targets(sources, token_fraction, max_repeats),
            covariates,
            max_repeats,
            salting,
            materialize,
        )
        plan = _reduce_rounding_error(
            materialize(_round_to_copies(rates, seed)), salting
        )
        columns = (
            "doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        )
        return checkpoint_table(plan.select(*columns))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to the plan, preserving all columns including ``doc_id``.

    Rows that share an id, including a null id, each use the rounded mean of their planned copy counts.
    """
    key = F.struct("doc_id").alias("key")
    copies = plan.groupBy(key).agg(F.round(F.avg("copies")).cast("int").alias("copies"))
    packed = documents.select(key, F.struct("*").alias("document"))
    sampled = join_by_size(
        packed, checkpoint_table(copies.filter(F.col("copies") > 0)), "key"
    )
    return sampled.select(F.inline(F.array_repeat("document", F.col("copies"))))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("stratum")


def _standardize(df: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Scale each covariate to a token-weighted mean of 0 and standard deviation of 1."""
    if not covariates:
        return df

    def moment(name: str, power: int) -> Column:
        value = F.col(name) ** power
        return zero_if_null(
            F.try_divide(
                F.sum(F.col("size") * value),
                F.sum(F.when(value.isNotNull(), F.col("size"))),
            )
        )

    moments = df.agg(
        *(F.array(moment(name, 1), moment(name, 2)) for name in covariates)
    ).first()
    return df.withColumns(
        {
            name: zero_if_null(
                (F.col(name) - mean) / max(mean_square - mean**2, TOLERANCE) ** 0.5
            )
            for name, (mean, mean_square) in zip(covariates, moments)
        }
    )


def _with_targets(
    sources: DataFrame, token_fraction: float, max_repeats: int
) -> DataFrame:
    """Add each source's token ``target`` by water-filling, redistributing the excess from capped sources by weight."""
    cap = (F.col("source_size") * max_repeats).cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight > cap
        remaining_budget = F.sum("source_size") * token_fraction - zero_if_null(
            F.sum(F.when(is_capped, cap))
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= tokens_per_weight * (1 + 1e-14):
            return sources.select(
                "stratum",
                "source_size",
                F.least(F.col("weight") * tokens_per_weight, cap).alias("target"),
            )
        tokens_per_weight = next_estimate


def _dot(columns: Sequence[str], coefficients: np.ndarray) -> Column:
    # Array literals are not inlined by codegen, so the generated code is compiled once for all iterations.
    values = F.lit(coefficients.tolist())
    return sum(
        (F.col(name) * values[index] for index, name in enumerate(columns)), F.lit(0.0)
    )


def _fit_sampling_rates(
    df: DataFrame,
    sources: DataFrame,
    covariates: Sequence[str],
    max_repeats: int,
    salting: Salting,
    materialize: Materializer,
) -> DataFrame:
    """Fit each row's sampling ``rate`` using Newton's method on the dual.

    Each iteration runs one aggregation over all rows. The tilt block of the Hessian is diagonal, so the tilts are
    eliminated within the distributed per-source table. Only the small system for the slopes is collected to the
    driver.
    """
    target = F.col("target")
    mass = F.col("mass")
    curvature = F.col("curvature")
    initial_tilt = F.when(target <= 0, -np.inf).when(
        target >= F.col("source_size") * max_repeats, np.inf
    )
    state = sources.withColumn(
        "tilt", initial_tilt.otherwise(F.log(target / F.col("source_size")))
    )
    slopes = np.zeros(len(covariates))
    for iteration in range(MAX_ITERATIONS):
        exponent = F.col("tilt") + _dot(covariates, slopes)
        uncapped_rate = F.exp(
            F.greatest(F.least(exponent, F.lit(MAX_EXPONENT)), F.lit(-MAX_EXPONENT))
        )
        rates = salting.join(df, state).withColumns(
            {
                "tilted": uncapped_rate,
                "rate": F.least(uncapped_rate, F.lit(max_repeats)),
            }
        )
        # A source's mass is concave in exp(tilt), so take the Newton step in exp(tilt), using the uncapped
        # solution as a lower bound. From there, the step cannot overshoot.
        factor = F.greatest(
            1 + F.try_divide(target - mass, curvature),
            F.try_divide(target, "unlimited_mass"),
        )
        is_unconverged = F.abs(mass - target) > TOLERANCE * F.greatest(
            target, F.lit(1.0)
        )
        dual_terms = _aggregate_dual_terms(
            rates, state.columns, covariates, max_repeats
        )
        dual_terms = materialize(dual_terms).withColumn(
            "step", F.when(is_unconverged, F.log(factor)).otherwise(0.0)
        )

        num_unconverged, slope_delta = _compute_newton_step(
            dual_terms, covariates, slopes, is_unconverged
        )
        slope_delta *= iteration < SLOPE_ITERATIONS
        if not num_unconverged and np.abs(slope_delta).max(initial=0) <= TOLERANCE**0.5:
            return rates.select(
                *df.columns[:3],
                "source_size",
                "target",
                F.round("rate", 9).alias("rate"),
            )
        offset = zero_if_null(
            F.try_divide(
                _dot([f"cross_{name}" for name in covariates], slope_delta), curvature
            )
        )
        state = dual_terms.withColumn(
            "tilt", F.col("tilt") + F.col("step") - offset
        ).select(*state.columns)
        slopes = slopes + slope_delta
    raise RuntimeError(
        f"the mix did not reach its targets in {MAX_ITERATIONS} iterations"
    )


def _aggregate_dual_terms(
    rates: DataFrame,
    group_cols: Sequence[str],
    covariates: Sequence[str],
    max_repeats: int,
) -> DataFrame:
    """Aggregate the dual's gradient and Hessian terms per source. Capped rates contribute no curvature."""
    mass = F.col("size") * F.col("rate")
    mass_below_cap = F.when(F.col("tilted") < max_repeats, mass).otherwise(0.0)
    pairs = itertools.product(covariates, repeat=2)
    return rates.groupBy(*group_cols).agg(
        F.sum(mass).alias("mass"),
        F.sum(F.col("size") * F.col("tilted")).alias("unlimited_mass"),
        F.sum(mass_below_cap).alias("curvature"),
        *(F.sum(mass * F.col(name)).alias(f"gradient_{name}") for name in covariates),
        *(
            F.sum(mass_below_cap * F.col(name)).alias(f"cross_{name}")
            for name in covariates
        ),
        *(
            F.sum(mass_below_cap * F.col(left) * F.col(right)).alias(f"{left}_{right}")
            for left, right in pairs
        ),
    )


def _compute_newton_step(
    dual_terms: DataFrame,
    covariates: Sequence[str],
    slopes: np.ndarray,
    is_unconverged: Column,
) -> tuple[int, np.ndarray]:
    """Return the number of unconverged sources and the Newton step for the slopes, using the Schur complement."""
    cross = {name: F.col(f"cross_{name}") for name in covariates}
    gradient = [
        F.sum(F.col(f"gradient_{name}") + cross[name] * F.col("step"))
        for name in covariates
    ]
    hessian = [
        F.sum(
            F.col(f"{left}_{right}")
            - zero_if_null(F.try_divide(cross[left] * cross[right], "curvature"))
        )
        for left, right in itertools.product(covariates, repeat=2)
    ]
    num_unconverged, target_tokens, gradient, hessian = dual_terms.agg(
        F.count_if(is_unconverged),
        F.sum("target"),
        F.array(*gradient),
        F.array(*hessian),
    ).first()
    if not target_tokens or not covariates:
        return num_unconverged, np.zeros_like(slopes)
    ridge = REGULARIZATION * target_tokens * np.eye(len(slopes))
    slope_delta = -np.linalg.solve(
        np.reshape(hessian, ridge.shape) + ridge, gradient + ridge @ slopes
    )
    return num_unconverged, slope_delta / max(
        1.0, np.abs(slope_delta).max() / SLOPE_STEP
    )


def _round_to_copies(rates: DataFrame, seed: int) -> DataFrame:
    """Round rates down, then add one copy to rows in random order until each source reaches its target.

    The order favors large fractional parts, so a row's probability of rounding up is close to the fractional part
    of its rate (Pareto sampling; Rosén, 1997).
    """
    size = F.col("size")
    base_copies = F.when(size > 0, F.floor("rate")).otherwise(0)
    fraction = F.when(size > 0, F.col("rate") - base_copies).otherwise(0.0)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 12) + 0.5
    ) / 2**52
    prioritized = rates.withColumns(
        {
            "luck": uniform_draw,
            "turn": F.coalesce(
                F.try_divide(
                    uniform_draw * (1 - fraction), fraction * (1 - uniform_draw)
                ),
                F.lit(np.inf),
            ),
            "certain": base_copies * size,
            "optional": F.when(fraction > 0, size).otherwise(0),
        }
    )
    with_totals = running_totals(
        prioritized, ["stratum"], ["turn", "luck"], sums=["certain", "optional"]
    )
    should_round_up = F.col("certain_total") + F.col(
        "optional_before"
    ) + size / 2 <= F.col("target")
    is_fractional = F.col("optional") > 0
    return with_totals.select(
        *rates.columns,
        (base_copies + (is_fractional & should_round_up).cast("int"))
        .cast("int")
        .alias("copies"),
        F.when(is_fractional, F.when(should_round_up, -1).otherwise(1)).alias(
            "other_rounding"
        ),
        F.when(is_fractional, F.col("optional_before")).alias("place"),
    )


def _reduce_rounding_error(rounded: DataFrame, salting: Salting) -> DataFrame:
    """For each source, flip the rounding of the one row, if any, that most reduces the error against the target."""
    residual = F.max("target") - F.sum(F.col("size") * F.col("copies"))
    with_residual = salting.join(
        rounded, rounded.groupBy("stratum").agg(residual.alias("miss"))
    )
    error_after_flip = F.abs(F.col("miss") - F.col("other_rounding") * F.col("size"))
    candidates = with_residual.filter(error_after_flip < F.abs("miss")).groupBy(
        "stratum"
    )
    best_flips = candidates.agg(
        F.min_by("place", F.struct(error_after_flip, "place")).alias("chosen")
    )
    adjustment = F.when(
        F.col("place") == F.col("chosen"), F.col("other_rounding")
    ).otherwise(0)
    return salting.join(rounded, best_flips, "left").withColumn(
        "copies", F.col("copies") + adjustment
    )
