"""Minimum-covariance-determinant (MCD) estimates for any number of groups at once, in built-in functions only.

The MCD estimate is the mean and covariance of that share of a group's points whose covariance has the smallest
determinant, so outliers cannot drag it towards themselves. From a start at the medians, each concentration step
keeps the points nearest to the current estimate and estimates again (Rousseeuw and Van Driessen, 1999).

A step is one pass. Points are summed into narrow shells of distance before the shuffle, and the nearest shells are
taken, the last one in part. So no group is ever sorted or gathered, whatever its size.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.sources.workspace import Store

_DISTANCE_BINS_PER_LOG_UNIT = 32
_NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, from the series of the incomplete gamma function."""
    half, shape = value / 2, degrees / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of the array `point` under the arrays `centre` and `precision`."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(f"abs({' + '.join(terms)})")


def _invert_covariance(estimates: DataFrame, size: int) -> DataFrame:
    """Replace the flat matrix `covariance` by `precision` and `log_determinant`, by sweeping each pivot in turn."""
    pivot = f"s.m[k * {size + 1}]"
    in_row = f"s.m[at - at % {size} + k]"
    in_column = f"s.m[k * {size} + at % {size}]"
    swept = (
        f"CASE WHEN at = k * {size + 1} THEN -1 / v WHEN at div {size} = k OR at % {size} = k THEN v / {pivot} "
        f"ELSE v - {in_row} * {in_column} / {pivot} END"
    )
    inverse = (
        f"aggregate(sequence(0, {size - 1}), named_struct('m', covariance, 'log', 0D), "
        f"(s, k) -> named_struct('m', transform(s.m, (v, at) -> {swept}), 'log', s.log + ln({pivot})), "
        "s -> named_struct('precision', transform(s.m, v -> -v), 'log_determinant', s.log))"
    )
    return estimates.selectExpr("group", "centre", f"inline(array({inverse}))")


def _initialize_from_medians(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Medians and quartile ranges. On a grid of a quarter floor they are exact and take little memory."""
    axes = range(len(floors))
    quartiles = points.groupBy("group").agg(
        *(
            F.expr(
                f"percentile(rint(point[{i}] / {floors[i] / 4}D), array(0.25, 0.5, 0.75)) AS q{i}"
            )
            for i in axes
        )
    )
    variances = [
        f"pow((q{i}[2] - q{i}[0]) * {floors[i] / 4 / _NORMAL_INTERQUARTILE_RANGE}D, 2) + {floors[i] ** 2}D"
        for i in axes
    ]
    return quartiles.selectExpr(
        "group",
        f"array({', '.join(f'q{i}[1] * {floors[i] / 4}D' for i in axes)}) AS centre",
        f"array({', '.join(variances[i] if i == j else '0D' for i in axes for j in axes)}) AS covariance",
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """The `centre` and `covariance` of the share `support` of each group that is nearest to its estimate."""
    size, axes = len(floors), range(len(floors))
    moments = {f"m{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    shells = (
        join_with_auto_broadcast(points, estimates, ["group"], "inner")
        .groupBy(
            "group",
            F.floor(
                _DISTANCE_BINS_PER_LOG_UNIT
                * F.log1p(squared_mahalanobis_distance(size))
            ).alias("shell"),
        )
        .agg(
            F.expr("count(1) AS n"),
            *(F.expr(f"avg({term}) AS {name}") for name, term in moments.items()),
        )
    )
    room = f"{support}D * sum(n) OVER (PARTITION BY group) - sum(n) OVER (PARTITION BY group ORDER BY shell) + n"
    means = (
        shells.selectExpr("*", f"greatest(0, least(n, {room})) AS taken")
        .groupBy("group")
        .agg(
            *(F.expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments)
        )
    )
    # The inner part of a normal cloud is narrower than the whole by this factor.
    widening = support / chi_square_cdf(chi_square_quantile(support, size), size + 2)
    entries = (
        f"{widening}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {floors[i] ** 2 * (i == j)}D"
        for i in axes
        for j in axes
    )
    centre = ", ".join(f"m{i}" for i in axes)
    return means.selectExpr(
        "group",
        f"array({centre}) AS centre",
        f"array({', '.join(entries)}) AS covariance",
    )


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    store: Store,
    support: float = 0.6,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Per `group` of the arrays `point`: the `centre`, the flat `precision` matrix and the `log_determinant`.

    The square of each coordinate's floor is added to its variance. That keeps the estimate regular where most
    points agree exactly, and says which differences are too small to matter. Steps end when no group's log
    determinant moves by more than `tolerance`.
    """
    estimates = store(
        _invert_covariance(_initialize_from_medians(points, floors), len(floors))
    )
    for step in range(max_steps):
        before = estimates.selectExpr("group", "log_determinant AS before")
        improved = _invert_covariance(
            _run_concentration_step(points, estimates, floors, support), len(floors)
        )
        compared = store(join_with_auto_broadcast(improved, before, ["group"]))
        estimates = compared.drop("before")
        if (
            step
            and compared.filter(
                f"abs(log_determinant - before) > {tolerance}"
            ).isEmpty()
        ):
            break
    return estimates
