"""Yearly and daily seasonality per series, fitted by least-squares harmonic regression."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, month

from gaugeline.functions import clock
from gaugeline.functions.clock import DAY, HOUR

CYCLES = {"yearly": 365.25 * DAY, "daily": DAY}


def _covers_all_slots(slot_col: str, num_slots: int) -> str:
    return f"bit_count(bit_or(shiftleft(1, {slot_col}))) = {num_slots}"


def _solve_normal_equations(
    moments: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Solve each row's normal equations by Gaussian elimination, adding ``slope_<feature>``.

    Covariance columns are named ``cov_<a>_<b>``. After elimination, the target's variance column
    holds the mean squared residual.
    """
    variables = [*features, target]
    for index, pivot in enumerate(features):
        reduced_covariances = {
            f"cov_{a}_{b}": expr(
                f"cov_{a}_{b} - try_divide(cov_{pivot}_{a} * cov_{pivot}_{b}, cov_{pivot}_{pivot})"
            )
            for a, b in combinations_with_replacement(variables[index + 1 :], 2)
        }
        moments = moments.withColumns(reduced_covariances)
    for index, pivot in reversed(list(enumerate(features))):
        solved_terms = "".join(
            f" - cov_{pivot}_{name} * slope_{name}" for name in features[index + 1 :]
        )
        slope = f"try_divide(cov_{pivot}_{target}{solved_terms}, cov_{pivot}_{pivot})"
        moments = moments.withColumn(f"slope_{pivot}", expr(slope))
    return moments


def _fourier_features() -> dict[str, Column]:
    features = {}
    for cycle, period in CYCLES.items():
        period_micros = clock.to_micros(period)
        angle = f"2 * pi() * pmod(unix_micros(point_time), {period_micros}L) / {period_micros}L"
        features |= {
            f"{cycle}_{func}": expr(f"{func}({angle})") for func in ("sin", "cos")
        }
    return features


def fit_cycles(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an intercept (``level``) and a sinusoid per cycle; report the amplitudes and ``rmse``.

    Only series that cover all months and all hours of the day are fitted. A single distributed
    aggregation computes the covariances, reducing a series of any length to one row.
    """
    features = _fourier_features()
    variables = [*features, "field_value"]
    calendar_columns = {
        "month": month(clock.utc_date("point_time")),
        "hour": clock.slot_of_day("point_time", HOUR),
    }
    pairs = combinations_with_replacement(variables, 2)
    moments = (
        records.withColumns(features | calendar_columns)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS reading_count"),
            expr(
                f"{_covers_all_slots('month', 12)} AND {_covers_all_slots('hour', 24)} AS covered"
            ),
            *[expr(f"avg({name}) AS mean_{name}") for name in variables],
            *[expr(f"covar_pop({a}, {b}) AS cov_{a}_{b}") for a, b in pairs],
        )
    )
    seasonal_mean = " + ".join(f"slope_{name} * mean_{name}" for name in features)
    return _solve_normal_equations(
        moments.filter("covered"), list(features), "field_value"
    ).selectExpr(
        *keys,
        "reading_count",
        f"mean_field_value - ({seasonal_mean}) AS level",
        *[
            f"hypot(slope_{cycle}_sin, slope_{cycle}_cos) AS {cycle}_amplitude"
            for cycle in CYCLES
        ],
        "sqrt(greatest(cov_field_value_field_value, 0)) AS rmse",
    )
