"""Impute a sensor's missing days with a per-site fixed-effects model: daily value = sensor effect + date effect.

Eliminating the sensor effects from the least-squares fit leaves one equation per date, with two dates coupled by each
sensor observed on both. The conjugate gradient method solves this system without materialising the matrix: an iteration
needs only each sensor's mean over its runs of consecutive days, computed from prefix sums. Spark therefore aggregates
each site to its dates and distinct coverage patterns, and a task's time and memory per iteration are linear in those.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.models.graph import local_connected_components
from loamflow.operators.joins import salted_join
from loamflow.parallel import spread
from loamflow.sources.folders import stage

_TOLERANCE = 1e-14


def _group_coverage_patterns(days: DataFrame) -> DataFrame:
    """Count ``n_sensors`` per site and coverage pattern, defined by its run start (``firsts``) and end (``lasts``)."""

    def collect_flagged_days(flag_col: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(flag_col), F.unix_date("date")))
        )

    return (
        days.groupBy("site_id", "sensor")
        .agg(
            collect_flagged_days("starts_run").alias("firsts"),
            collect_flagged_days("ends_run").alias("lasts"),
        )
        .groupBy(F.col("site_id").alias("pattern_site_id"), "firsts", "lasts")
        .agg(F.count("*").alias("n_sensors"))
    )


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite operator, preconditioned by its approximate ``diagonal``."""
    x, residual = np.zeros(len(rhs)), rhs.copy()
    direction = residual / diagonal
    error = residual @ (residual / diagonal)
    threshold = _TOLERANCE**2 * error
    while error > threshold:
        product = matvec(direction)
        step_size = error / (direction @ product)
        x += step_size * direction
        residual -= step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return x


def _fit_date_effects(dates: pa.Table, patterns: pa.Table) -> pa.Table:
    """Fit one site's date effects, which sum to 0 in each ``chain`` (connected component of sensor-linked dates)."""
    dates = dates.sort_by("day")
    n = len(dates)
    firsts = patterns["firsts"].combine_chunks()
    lasts = patterns["lasts"].combine_chunks()
    pattern_ids = firsts.value_parent_indices().to_numpy()
    start = np.searchsorted(dates["day"], firsts.flatten())
    end = np.searchsorted(dates["day"], lasts.flatten()) + 1

    def sum_over_runs(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each date, sum the values of the runs that cover it."""
        return np.cumsum(
            np.bincount(start, values, n + 1) - np.bincount(ends, values, n + 1)
        )[:n]

    continued = np.flatnonzero(sum_over_runs(np.ones(len(start)), end - 1))
    resumed = np.flatnonzero(pattern_ids[1:] == pattern_ids[:-1])
    chain = local_connected_components(
        n, np.r_[continued, start[resumed]], np.r_[continued + 1, start[resumed + 1]]
    )
    chain_size = np.bincount(chain)[chain]
    n_sensors = dates["n_sensors"].to_numpy()
    weight = patterns["n_sensors"].to_numpy() / np.bincount(pattern_ids, end - start)

    def matvec(x: np.ndarray) -> np.ndarray:
        prefix_sums = np.r_[0, np.cumsum(x)]
        weighted_means = weight * np.bincount(
            pattern_ids, prefix_sums[end] - prefix_sums[start]
        )
        return (
            n_sensors * x
            - sum_over_runs(weighted_means[pattern_ids], end)
            + np.bincount(chain, x)[chain] / chain_size
        )

    effect = _solve_conjugate_gradient(matvec, dates["excess"].to_numpy(), n_sensors)
    return pa.table(
        {
            "site_id": dates["site_id"],
            "date": dates["date"],
            "date_effect": effect,
            "chain": chain,
        }
    )


def fit_peer_effects(daily_vwc: DataFrame) -> DataFrame:
    """Return ``observed`` and ``fitted`` per sensor and site date; ``fitted`` is null if the two are not connected."""
    by_date = Window.partitionBy("sensor").orderBy("date")
    all_days = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def has_gap(offset: int) -> Column:
        return (
            ~F.lead("date", offset).over(by_date).eqNullSafe(F.date_add("date", offset))
        )

    days = stage(
        daily_vwc.select("site_id", "sensor", "date", "vwc").withColumns(
            {
                "excess": F.col("vwc") - F.avg("vwc").over(all_days),
                "starts_run": has_gap(-1),
                "ends_run": has_gap(1),
            }
        )
    )
    dates = days.groupBy("site_id", "date", F.unix_date("date").alias("day")).agg(
        F.count("*").alias("n_sensors"), F.sum("excess").alias("excess")
    )
    date_effects = stage(
        spread(dates, "site_id")
        .groupBy("site_id")
        .cogroup(
            spread(_group_coverage_patterns(days), "pattern_site_id").groupBy(
                "pattern_site_id"
            )
        )
        .applyInArrow(
            _fit_date_effects,
            "site_id bigint, date date, date_effect double, chain bigint",
        )
    )
    sensor_effects = (
        days.join(date_effects, ["site_id", "date"])
        .groupBy("site_id", "sensor", F.col("chain").alias("sensor_chain"))
        .agg(F.avg(F.col("vwc") - F.col("date_effect")).alias("sensor_effect"))
    )
    fitted = F.when(
        F.col("chain") == F.col("sensor_chain"),
        F.col("sensor_effect") + F.col("date_effect"),
    )
    return (
        salted_join(date_effects, sensor_effects, "site_id", "date")
        .join(
            days.select("sensor", "date", F.col("vwc").alias("observed")),
            ["sensor", "date"],
            "left",
        )
        .select("sensor", "date", "observed", fitted.alias("fitted"))
    )
