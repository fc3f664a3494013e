"""Detect and correct calibration drift and level shifts by comparing soil probes within a site.

Median polish estimates a common daily signal per site and depth that is robust to a minority of faulty probes.
A healthy probe tracks that signal with its own offset, gain and lag. Each probe's residuals are
searched for persistent steps and linear ramps, which are then subtracted from its series.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.missing import plausible_vwc, null_if_out_of_range
from loamflow.functions.stats import MIN_STDDEV
from loamflow.operators.cleaning import drop_unidentified_readings
from loamflow.operators.fleet import with_site_id
from loamflow.operators.ordered import add_exact_median
from loamflow.operators.reshape import DEPTH_COLUMNS, stack_aggregates
from loamflow.operators.timegrid import add_utc_date
from loamflow.parallel import spread

# Minimum probe count and maximum rainfall for a day to have a site signal.
MIN_PROBES = 3
MAX_RAIN_MM = 5.0

# Days with a site signal required per changepoint: in total, and on each side of its onset.
MIN_DAYS = 14
MIN_DAYS_EACH_SIDE = 5

# Minimum changepoint magnitude in percentage points, and minimum fraction of residual variance it must explain.
MIN_ERROR_VWC = 2.0
MIN_EXPLAINED_VARIANCE = 0.6

# Time constant for how far slow-draining soil lags the site signal.
SMOOTHING_DAYS = 7

_RESULT_SCHEMA = "sensor string, depth int, date date, vwc double, drift double, shift double, corrected double"


def aggregate_probe_days(
    readings: DataFrame, sensors: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the daily mean ``vwc`` of each probe in ``sensors``, flagging days ``comparable`` across probes.

    A day is not comparable if the probe is stuck or there is heavy rain, which reaches probes at different rates.
    """
    depth_aggs = {
        depth: {
            "vwc": F.avg(plausible_vwc(column)),
            "spread": F.stddev_samp(plausible_vwc(column)),
        }
        for depth, column in DEPTH_COLUMNS.items()
    }
    days = stack_aggregates(
        add_utc_date(drop_unidentified_readings(readings)),
        ["sensor", "date"],
        "depth",
        depth_aggs,
    )
    excluded = (F.col("spread") < MIN_STDDEV) | (F.col("rain") > MAX_RAIN_MM)
    return (
        with_site_id(days.filter(F.col("vwc").isNotNull()), sensors)
        .join(weather.select("site_id", "date", "rain"), ["site_id", "date"], "left")
        .select(
            "site_id",
            "sensor",
            "depth",
            "date",
            "vwc",
            F.coalesce(~excluded, F.lit(True)).alias("comparable"),
        )
    )


def with_site_signal(days: DataFrame, iterations: int = 2) -> DataFrame:
    """Add ``signal``, the daily median of a site's comparable probes after adjusting for their offsets and gains."""
    site_day_keys = ["site_id", "depth", "date"]
    probe_keys = ["sensor", "depth"]
    value = F.when(F.col("comparable"), F.col("vwc"))

    # Fit the gain on day-to-day differences, which are barely affected by drift and shifts.
    by_date = Window.partitionBy(*probe_keys).orderBy("date")
    all_days = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    diffs = {
        "rise": value - F.lag(value).over(by_date),
        "site_rise": F.col("signal") - F.lag("signal").over(by_date),
    }
    gain = F.coalesce(
        null_if_out_of_range(F.regr_slope("rise", "site_rise").over(all_days), 0.5, 2),
        F.lit(1.0),
    )

    days = add_exact_median(days, value, site_day_keys, "signal")
    for _ in range(iterations):
        days = days.withColumns(diffs).withColumn("scaled", value / gain)
        days = add_exact_median(
            days, F.col("scaled") - F.col("signal"), probe_keys, "offset"
        )
        days = add_exact_median(
            days, F.col("scaled") - F.col("offset"), site_day_keys, "signal", MIN_PROBES
        )
    return days


def _inlier_day_indices(vwc: np.ndarray, signal: np.ndarray) -> np.ndarray:
    """Return the indices of days that have a signal and whose deviation from it is close to the rolling median."""
    indices = np.flatnonzero(~np.isnan(signal))
    if len(indices) == 0:
        return indices
    deviation = (vwc - signal)[indices]
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(deviation, 2, mode="reflect"), 5
    )
    return indices[np.abs(deviation - np.median(windows, axis=1)) < MIN_ERROR_VWC]


def _baseline_design_matrix(day: np.ndarray, signal: np.ndarray) -> np.ndarray:
    """Build regressors for a probe's offset, gain and lag; the lag term is the signal's exponential moving average."""
    interpolated = np.interp(
        np.arange(day[0] - 4 * SMOOTHING_DAYS, day[-1] + 1), day, signal
    )
    kernel = np.exp(-np.arange(4 * SMOOTHING_DAYS + 1) / SMOOTHING_DAYS)
    smoothed = np.convolve(interpolated, kernel / kernel.sum(), "valid")[day - day[0]]
    return np.column_stack([np.ones(len(day)), signal, smoothed])


def _find_best_changepoint(
    day: np.ndarray, vwc: np.ndarray, design_matrix: np.ndarray
) -> tuple[bool, int] | None:
    """Return ``(is_ramp, onset)`` for the step or ramp that best explains the residuals, or None if below threshold.

    Steps and ramps are both 0 before their onset, so suffix sums evaluate all candidate onsets at once.
    """

    def suffix_sums(values: np.ndarray) -> np.ndarray:
        return values[::-1].cumsum(axis=0)[::-1]

    left_vectors, singular_values, _ = np.linalg.svd(design_matrix, full_matrices=False)
    basis = left_vectors[:, singular_values > MIN_STDDEV]
    residuals = vwc - basis @ (basis.T @ vwc)
    t = (day - day[-1])[:, None].astype(float)
    columns = np.column_stack([np.ones(len(day)), t, residuals, basis])
    step_sums = suffix_sums(columns)
    ramp_sums = suffix_sums(t * columns) - t * step_sums

    candidates = slice(MIN_DAYS_EACH_SIDE, 1 - MIN_DAYS_EACH_SIDE)
    products = np.stack([step_sums, ramp_sums])[:, candidates]
    squared_norms = np.stack(
        [step_sums[:, 0], ramp_sums[:, 1] - t[:, 0] * ramp_sums[:, 0]]
    )[:, candidates]
    coefficient = products[..., 2] / np.maximum(
        squared_norms - (products[..., 3:] ** 2).sum(axis=-1), MIN_STDDEV
    )
    explained = coefficient * products[..., 2]
    is_ramp, onset_index = best = np.unravel_index(explained.argmax(), explained.shape)
    onset = day[candidates][onset_index]
    magnitude = coefficient[best] * (day[-1] - onset if is_ramp else 1)
    if (
        explained[best] < MIN_EXPLAINED_VARIANCE * (residuals @ residuals)
        or abs(magnitude) < MIN_ERROR_VWC
    ):
        return None
    return bool(is_ramp), onset


def estimate_drift_and_shift(
    day: np.ndarray, vwc: np.ndarray, signal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a probe's drift and shift on each day, excluding days with a NaN ``signal`` from the fit.

    Changepoints are selected greedily, then fitted jointly. The start of the series is assumed to be calibrated.
    """
    inliers = _inlier_day_indices(vwc, signal)
    if len(inliers) < MIN_DAYS:
        return np.zeros(len(day)), np.zeros(len(day))
    baseline = _baseline_design_matrix(day[inliers], signal[inliers])
    regressors = np.empty((len(day), 0))
    is_ramp = np.empty(0, bool)
    while len(is_ramp) < len(inliers) // MIN_DAYS:
        changepoint = _find_best_changepoint(
            day[inliers], vwc[inliers], np.hstack([baseline, regressors[inliers]])
        )
        if changepoint is None:
            break
        ramp, onset = changepoint
        days_since_onset = np.minimum(day, day[inliers[-1]]) - onset
        regressors = np.column_stack(
            [
                regressors,
                days_since_onset.clip(min=0) if ramp else days_since_onset >= 0,
            ]
        )
        is_ramp = np.append(is_ramp, ramp)
    coefficients = np.linalg.lstsq(
        np.hstack([baseline, regressors[inliers]]), vwc[inliers]
    )[0][baseline.shape[1] :]
    return regressors @ (coefficients * is_ramp), regressors @ (coefficients * ~is_ramp)


def _correct_probe(days: pa.Table) -> pa.Table:
    days = days.sort_by("day")
    day, vwc, signal = (days[column].to_numpy() for column in ("day", "vwc", "signal"))
    drift, shift = estimate_drift_and_shift(day, vwc, signal)
    passthrough = {
        column: days[column] for column in ("sensor", "depth", "date", "vwc")
    }
    return pa.table(
        {
            **passthrough,
            "drift": drift,
            "shift": shift,
            "corrected": vwc - drift - shift,
        }
    )


def correct_drift(days: DataFrame) -> DataFrame:
    """Return ``drift`` and ``shift`` (0 if none) and ``corrected`` moisture for each ``aggregate_probe_days`` row."""
    series = with_site_signal(days).selectExpr(
        "sensor",
        "depth",
        "date",
        "vwc",
        "unix_date(date) AS day",
        "CASE WHEN comparable THEN signal END AS signal",
    )
    return (
        spread(series, "sensor", "depth")
        .groupBy("sensor", "depth")
        .applyInArrow(_correct_probe, _RESULT_SCHEMA)
    )
