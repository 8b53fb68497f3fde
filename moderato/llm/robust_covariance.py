"""Minimum covariance determinant (MCD) estimation for many strata at once, using built-in Spark functions only.

A concentration step (Rousseeuw and Van Driessen, 1999) recomputes the mean and covariance from the points nearest to
the current estimate, which never increases the determinant. Here each step is one aggregation: points are summed into
narrow distance bins, which are accumulated in ascending order. No stratum is ever sorted or loaded into a single task.
"""

import itertools
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    transform,
    when,
)

from moderato.llm.frames import MAX_BROADCAST_ROWS
from moderato.scratch import materialize

# Distance bins (rings) per doubling of the squared distance. The bin at the support boundary gets a fractional weight.
_RINGS_PER_OCTAVE = 32

# The quartiles are only used for initialization, so a 1% rank error is acceptable.
_INITIAL_ESTIMATE_ACCURACY = 100


def fit_mcd(
    points: DataFrame,
    resolution: Sequence[float],
    support: float = 0.7,
    min_points: int = 1,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit an MCD estimate to the `point` vectors of each `stratum` that has at least `min_points` rows.

    Returns `n_points`, `centre`, a flattened `precision` matrix and `log_det` per stratum. The estimate uses the
    fraction `support` of the points, so all the rest may be outliers. `resolution` is a standard deviation added to
    each feature as regularization, because a feature that is constant in most points would make the covariance
    singular. The fit is initialized from both the median and the mean, iterates until no log-determinant decreases by
    more than `tolerance`, and keeps the result with the smaller determinant.
    """
    estimates = materialize(
        _initial_estimates(points, resolution).where(col("n_points") >= min_points),
        "estimates",
    )
    maybe_broadcast = (
        broadcast if estimates.count() <= MAX_BROADCAST_ROWS else lambda df: df
    )
    update_estimates = _concentration_step(resolution, support)
    gain = math.inf
    while gain > tolerance:
        estimates = materialize(
            update_estimates(points.join(maybe_broadcast(estimates), "stratum")),
            "estimates",
        )
        gain = estimates.agg(F.max("gain")).first()[0] or 0.0
    best = F.min(struct("log_det", "n_points", "centre", "precision")).alias("best")
    return estimates.groupBy("stratum").agg(best).select("stratum", "best.*")


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance between `point` and `centre`, given the `precision` matrix."""
    diffs = [col("point")[i] - col("centre")[i] for i in range(n_dims)]
    return _sum_columns(
        diffs[i] * diffs[j] * col("precision")[i * n_dims + j] * (1 if i == j else 2)
        for i, j in _upper_triangle(n_dims)
    )


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half = dof / 2, value / 2
    terms = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(int(value) + 60)
    )
    return math.fsum(map(math.exp, terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _initial_estimates(points: DataFrame, resolution: Sequence[float]) -> DataFrame:
    features = [col("point")[i] for i in range(len(resolution))]
    quartiles = (
        percentile_approx(x, [0.25, 0.5, 0.75], _INITIAL_ESTIMATE_ACCURACY)
        for x in features
    )
    summaries = points.groupBy("stratum").agg(
        count("*").alias("n_points"),
        array(*quartiles).alias("quartiles"),
        array(*map(avg, features)).alias("means"),
        array(*map(stddev_pop, features)).alias("deviations"),
    )

    def diagonal_estimate(centre: Column, stddevs: Column) -> Column:
        indices = itertools.product(range(len(resolution)), repeat=2)
        precision = (
            1 / (stddevs[i] ** 2 + resolution[i] ** 2) if i == j else lit(0.0)
            for i, j in indices
        )
        return struct(centre.alias("centre"), array(*precision).alias("precision"))

    # The interquartile range of a normal distribution is 1.349 standard deviations.
    robust_stddevs = transform(
        "quartiles", lambda quartiles: (quartiles[2] - quartiles[0]) / 1.349
    )
    median_estimate = diagonal_estimate(
        transform("quartiles", lambda quartiles: quartiles[1]), robust_stddevs
    )
    candidates = posexplode(
        array(median_estimate, diagonal_estimate(col("means"), col("deviations")))
    )
    estimates = summaries.select(
        "stratum", "n_points", candidates.alias("start", "estimate")
    )
    return estimates.select(
        "stratum",
        "start",
        "n_points",
        "estimate.*",
        lit(math.inf).alias("lowest_log_det"),
    )


def _concentration_step(resolution: Sequence[float], support: float):
    """Return a function that computes the next estimates from points joined with their current estimates."""
    n_dims = len(resolution)
    keys = ["stratum", "start", "n_points", "lowest_log_det"]
    distance_bin = floor(
        log2(squared_mahalanobis_distance(n_dims) + 1e-9) * _RINGS_PER_OCTAVE
    ).alias("ring")
    terms = {f"x{i}": col("point")[i] for i in range(n_dims)}
    terms |= {
        f"x{i}x{j}": terms[f"x{i}"] * terms[f"x{j}"] for i, j in _upper_triangle(n_dims)
    }
    bin_aggs = [
        count("*").alias("in_ring"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    ]

    n_support = ceil(col("n_points") * support)
    n_preceding = F.sum("in_ring").over(
        Window.partitionBy("stratum", "start").orderBy("ring")
    ) - col("in_ring")
    bin_weight = least((n_support - n_preceding) / col("in_ring"), lit(1.0))
    means = [
        (F.sum(col("share") * col(name)) / n_support).alias(name) for name in terms
    ]

    # Consistency correction: truncating a normal distribution to the support reduces its variance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )

    def covariance(i: int, j: int) -> Column:
        scatter = col(f"x{min(i, j)}x{max(i, j)}") - col(f"x{i}") * col(f"x{j}")
        return scatter * consistency_factor + (resolution[i] ** 2 if i == j else 0.0)

    centre = array(*(f"x{i}" for i in range(n_dims))).alias("centre")
    inverse = _invert_matrix(
        array(
            *itertools.starmap(covariance, itertools.product(range(n_dims), repeat=2))
        ),
        n_dims,
    )
    best_log_det = col("lowest_log_det")
    convergence_cols = {
        "gain": best_log_det - col("log_det"),
        "lowest_log_det": least(best_log_det, "log_det"),
    }

    def update_estimates(joined: DataFrame) -> DataFrame:
        bins = joined.groupBy(*keys, distance_bin).agg(*bin_aggs)
        moments = (
            bins.withColumn("share", bin_weight)
            .where(col("share") > 0)
            .groupBy(*keys)
            .agg(*means)
        )
        fitted = moments.select(*keys, centre, inverse.alias("inverse")).select(
            *keys, "centre", "inverse.*"
        )
        return fitted.withColumns(convergence_cols)

    return update_estimates


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return `precision` and `log_det` of a flattened positive definite matrix by in-place Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * size + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i = floor(index / size).cast("int")
            j = index % size
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, entry / pivot)
                .when(j == k, -entry / pivot)
                .otherwise(
                    entry - entries[i * size + k] * entries[k * size + j] / pivot
                )
            )

        return _inversion_state(
            transform(entries, update_entry), state["log_det"] + log(pivot)
        )

    return aggregate(
        sequence(lit(0), lit(size - 1)), _inversion_state(matrix, lit(0.0)), eliminate
    )


def _inversion_state(entries: Column, log_det: Column) -> Column:
    return struct(entries.alias("precision"), log_det.alias("log_det"))


def _upper_triangle(size: int) -> Iterable[tuple[int, int]]:
    return itertools.combinations_with_replacement(range(size), 2)


def _sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)
