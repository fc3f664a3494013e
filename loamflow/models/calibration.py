"""Per-site robust linear regression of the preferred station's temperature on the fallback station's."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamflow.parallel import spread

PIVOT_C = 20.0
HUBER_DELTA_C = 0.5

_MAX_STEPS = 500
_TOLERANCE = 1e-11


def fit_huber_line(x: np.ndarray, y: np.ndarray, delta: float) -> np.ndarray:
    """Return the intercept and slope that minimize the Huber loss, using Newton's method with step halving."""
    design = np.column_stack([np.ones_like(x), x])

    def huber_loss(coefs: np.ndarray) -> float:
        abs_residual = np.abs(y - design @ coefs)
        clipped = np.minimum(abs_residual, delta)
        return clipped @ (abs_residual - clipped / 2)

    coefs = np.array([np.median(y - x), 1.0])
    for _ in range(_MAX_STEPS):
        residual = y - design @ coefs
        # Outliers have zero curvature, but a small epsilon keeps the system solvable when every point is an outlier.
        curvature = np.where(np.abs(residual) <= delta, 1.0, 1e-9)
        step = np.linalg.lstsq(
            (design.T * curvature) @ design, design.T @ residual.clip(-delta, delta)
        )[0]
        current_loss = huber_loss(coefs)
        while (
            np.abs(step).max() > _TOLERANCE and huber_loss(coefs + step) >= current_loss
        ):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            break
        coefs += step
    return coefs


def calibrate_stations(
    paired_hours: DataFrame, min_pairs: int = 24, min_stddev: float = 0.1
) -> DataFrame:
    """Return the fitted ``slope`` and the ``level`` at ``PIVOT_C`` for each site with enough paired hours and variance.

    Each task loads one site's hourly rows at a time: at most 8,784 per year, regardless of logging frequency.
    """

    def fit_site(pairs: pa.Table) -> pa.Table:
        level, slope = fit_huber_line(
            pairs["x"].to_numpy() - PIVOT_C, pairs["y"].to_numpy(), HUBER_DELTA_C
        )
        return pa.table(
            {
                "site_id": pairs["site_id"][:1],
                "n_pairs": [len(pairs)],
                "slope": [slope],
                "level": [level],
            }
        )

    site_window = Window.partitionBy("site_id")
    pairs = paired_hours.selectExpr(
        "site_id", "temp_secondary_fallback AS x", "temp_primary_preferred AS y"
    ).dropna()
    return (
        spread(pairs, "site_id")
        .withColumn(
            "enough",
            (F.count("*").over(site_window) >= min_pairs)
            & (F.stddev_pop("x").over(site_window) >= min_stddev),
        )
        .filter("enough")
        .groupBy("site_id")
        .applyInArrow(
            fit_site, "site_id bigint, n_pairs bigint, slope double, level double"
        )
    )
