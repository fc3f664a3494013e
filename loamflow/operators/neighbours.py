"""Impute missing site weather from the nearest site with a measurement (the donor)."""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.geo import (
    EARTH_RADIUS_M,
    neighbor_cells,
    great_circle_m,
    grid_cell,
)
from loamflow.functions.missing import finite
from loamflow.functions.stats import root_mean_square
from loamflow.operators.gapfill import interpolate_short_gaps, interpolate_linear
from loamflow.operators.reshape import stack, unpivot_series
from loamflow.operators.timegrid import add_missing_dates

NEIGHBOUR_FILL_VARIABLES = ("air_temp", "vp", "wind", "rain")
MAX_DISTANCE_M = 50_000
SITES_PER_CELL = 32

_SITE_VALUE_KEYS = ["site_id", "date", "variable"]
_QUERY_KEYS = ["lat", "lon", "date", "variable"]
_CELL_KEYS = ["cell", "date", "variable"]
# A power of two, so that finer cells nest exactly in coarser ones.
_CELL_SIZE_RATIO = 4
_MAX_GRID_LEVELS = 9


def get_site_coordinates(sites: DataFrame) -> DataFrame:
    """Return ``site_id``, ``lat`` and ``lon`` for sites where both coordinates are finite."""
    return sites.filter(finite("lat").isNotNull() & finite("lon").isNotNull()).select(
        "site_id", "lat", "lon"
    )


def compute_cell_sizes(
    coordinates: DataFrame, max_distance_m: int, sites_per_cell: int
) -> list[float]:
    """Return grid cell sizes from coarse to fine, stopping once no cell exceeds ``sites_per_cell`` locations.

    Sparse sites need only one level. The coarsest size ensures that a sphere of radius ``max_distance_m``,
    plus half a metre for rounding, overlaps at most two cells per axis.
    """
    cell_sizes = [
        2.0 * (max_distance_m + 1) / _CELL_SIZE_RATIO**level
        for level in range(_MAX_GRID_LEVELS)
    ]
    dense_cells = (
        coordinates.select("lat", "lon")
        .dropna()
        .distinct()
        .withColumn("side", F.explode(F.lit(cell_sizes)))
        .groupBy("side", grid_cell("lat", "lon", "side"))
        .count()
        .filter(F.col("count") > sites_per_cell)
    )
    return cell_sizes[: dense_cells.select("side").distinct().count() + 1]


def _donor_cell(cell_size: float) -> Column:
    return grid_cell("donor_lat", "donor_lon", cell_size)


def _join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that scale with sites times days and must not be broadcast.

    Spark would underestimate them from their file sizes, as coordinates, dates and variables compress very well.
    """
    return left.join(right.hint("merge"), keys, how)


def _refine_candidate_cells(
    candidate_cells: DataFrame,
    donor_values: DataFrame,
    cell_sizes: tuple[float, float],
    n_donors: int,
    max_distance_m: int,
) -> DataFrame:
    """Replace each query's candidate cells with the subcells that may contain one of its ``n_donors`` nearest donors.

    The distance to any donor in a subcell is an upper bound on the distance to that subcell's nearest donor.
    Subtracting the subcell's diagonal gives a lower bound.
    """
    coarse_size, fine_size = cell_sizes
    subcells = donor_values.groupBy(
        _donor_cell(coarse_size).alias("cell"),
        _donor_cell(fine_size).alias("part"),
        "date",
        "variable",
    )
    diagonal_m = (
        2
        * EARTH_RADIUS_M
        * math.asin(min(math.sqrt(3) * fine_size / (2 * EARTH_RADIUS_M), 1))
    )
    distance_window = (
        Window.partitionBy(*_QUERY_KEYS)
        .orderBy("metres")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _join_without_broadcast(
            candidate_cells,
            subcells.agg(F.min(F.struct("donor_lat", "donor_lon")).alias("one")),
            _CELL_KEYS,
        )
        .withColumn(
            "metres", great_circle_m("lat", "lon", "one.donor_lat", "one.donor_lon")
        )
        .withColumn(
            "enough",
            F.least(
                F.nth_value("metres", n_donors).over(distance_window),
                F.lit(max_distance_m),
            ),
        )
        .filter(F.col("metres") - diagonal_m <= F.col("enough") + 1)
        .select(*_QUERY_KEYS, F.col("part").alias("cell"))
    )


def add_nearest_donors(
    targets: DataFrame,
    site_weather: DataFrame,
    n_donors: int,
    max_distance_m: int = MAX_DISTANCE_M,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Add ``donors`` to ``targets``: up to ``n_donors`` nearest sites that measured the variable on that date.

    ``targets`` is a subset of ``site_weather``, the output of ``unpivot_site_weather``. Co-located sites share one
    query. In dense areas, cells are pruned level by level before sites are joined, avoiding an all-pairs comparison.
    """

    def top_n_per_group(df: DataFrame, keys: list[str], *order_by: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return (
            df.withColumn("rank", rank).filter(F.col("rank") <= n_donors).drop("rank")
        )

    donor_values = top_n_per_group(
        site_weather.dropna(subset=["lat", "value"]), _QUERY_KEYS, "site_id"
    )
    donor_values = donor_values.withColumnsRenamed(
        {column: f"donor_{column}" for column in ("site_id", "lat", "lon")}
    )
    cell_sizes = compute_cell_sizes(site_weather, max_distance_m, sites_per_cell)
    queries = (
        targets.select(*_QUERY_KEYS)
        .dropna()
        .distinct()
        .withColumn("corner", grid_cell("lat", "lon", cell_sizes[0], shift=-0.5))
    )
    candidate_cells = queries.select(
        *_QUERY_KEYS, F.explode(neighbor_cells("corner", (0, 1))).alias("cell")
    )
    for size_pair in pairwise(cell_sizes):
        candidate_cells = _refine_candidate_cells(
            candidate_cells, donor_values, size_pair, n_donors, max_distance_m
        )

    donors_in_range = (
        _join_without_broadcast(
            candidate_cells,
            donor_values.withColumn("cell", _donor_cell(cell_sizes[-1])),
            _CELL_KEYS,
        )
        .withColumn(
            "distance_m",
            F.floor(great_circle_m("lat", "lon", "donor_lat", "donor_lon") + 0.5),
        )
        .filter(F.col("distance_m") <= max_distance_m)
    )
    donors = F.sort_array(
        F.collect_list(F.struct("distance_m", "donor_site_id", "value"))
    ).alias("donors")
    nearest_donors = (
        top_n_per_group(donors_in_range, _QUERY_KEYS, "distance_m", "donor_site_id")
        .groupBy(*_QUERY_KEYS)
        .agg(donors)
    )
    return _join_without_broadcast(targets, nearest_donors, _QUERY_KEYS, "left")


def unpivot_site_weather(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Unpivot daily weather to one ``value`` per site, variable and date in the site's range, with coordinates."""
    dense_df = add_missing_dates(
        weather.select("site_id", "date", *NEIGHBOUR_FILL_VARIABLES), ["site_id"]
    )
    return unpivot_series(
        dense_df.join(get_site_coordinates(sites), "site_id", "left"),
        ["site_id", "lat", "lon", "date"],
        NEIGHBOUR_FILL_VARIABLES,
    )


def impute_from_neighbours(
    site_weather: DataFrame,
    max_distance_m: int = MAX_DISTANCE_M,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Return each gap in the output of ``unpivot_site_weather`` with the value from its nearest donor, if any."""
    gaps_with_donors = add_nearest_donors(
        site_weather.filter(F.col("value").isNull()),
        site_weather,
        1,
        max_distance_m,
        sites_per_cell,
    )
    imputed_df = gaps_with_donors.withColumn("donor", F.get("donors", 0))
    return imputed_df.select(
        *_SITE_VALUE_KEYS, "donor.donor_site_id", "donor.distance_m", "donor.value"
    )


def cross_validate_fill_methods(
    site_weather: DataFrame,
    max_distance_m: int = MAX_DISTANCE_M,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Compute leave-one-out error metrics per site, variable and fill ``method`` from ``unpivot_site_weather`` rows."""
    series_window = Window.partitionBy("site_id", "variable").orderBy("date")
    value = F.col("value")
    point = F.struct("date", "value")
    adjacent_points = {
        "left": F.lag(point).over(series_window),
        "right": F.lead(point).over(series_window),
    }
    # The nearest match is the site itself or a co-located one, so fetch two donors and exclude the site itself.
    holdout_df = add_nearest_donors(
        site_weather.filter(value.isNotNull()),
        site_weather,
        2,
        max_distance_m,
        sites_per_cell,
    ).withColumns(adjacent_points)
    other_donors = F.filter(
        "donors", lambda donor: donor["donor_site_id"] != F.col("site_id")
    )
    is_rain = F.col("variable") == "rain"
    estimates = {
        "neighbour": F.get(other_donors, 0)["value"],
        "interpolated": F.when(
            ~is_rain, interpolate_linear(F.col("left"), F.col("right"))
        ),
        "assumed_dry": F.when(is_rain, 0.0),
    }
    errors = {
        method: {"error": estimate - value} for method, estimate in estimates.items()
    }
    return (
        stack(holdout_df, ["site_id", "variable"], "method", errors)
        .dropna(subset=["error"])
        .groupBy("site_id", "variable", "method")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            root_mean_square("error").alias("rmse"),
        )
    )


def fill_weather_gaps(
    site_weather: DataFrame, max_distance_m: int = MAX_DISTANCE_M, max_days: int = 7
) -> DataFrame:
    """Fill gaps in the output of ``unpivot_site_weather`` and record each value's ``source``.

    The order of precedence is measured, neighbour, interpolated, missing.
    Rain is never interpolated because adjacent days predict it poorly.
    """
    imputed_df = impute_from_neighbours(site_weather, max_distance_m).select(
        *_SITE_VALUE_KEYS, F.col("value").alias("borrowed")
    )
    merged_df = _join_without_broadcast(
        site_weather, imputed_df, _SITE_VALUE_KEYS, "left"
    ).select(
        *_SITE_VALUE_KEYS,
        F.coalesce("value", "borrowed").alias("value"),
        F.when(F.col("value").isNotNull(), "measured")
        .otherwise("neighbour")
        .alias("source"),
    )
    return interpolate_short_gaps(
        merged_df,
        ["site_id"],
        F.when(F.col("variable") == "rain", 0).otherwise(max_days),
    )
