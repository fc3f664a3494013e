"""Find groups of nearby sensors with correlated daily soil moisture.

Each pair is compared only on the dates both sensors have, so no index on the series can safely prune pairs.
Pruning uses only location and date range: sensors are bucketed into bounded-size tiles within grid cells, and
tiles whose bounds are close enough and overlap in time are compared by matrix multiplication. Each comparison
emits at most one edge per sensor, enough to span the components it found, so pairs are never materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.functions.geo import EARTH_RADIUS_M, neighbor_cells, grid_cell
from loamflow.functions.stats import MIN_STDDEV
from loamflow.models.graph import connected_components, local_connected_components
from loamflow.operators.joins import skew_join, find_hot_keys
from loamflow.operators.neighbours import get_site_coordinates
from loamflow.sources.folders import stage

MAX_DISTANCE_M = 15_000
MIN_SHARED_DAYS = 14
MIN_CORRELATION = 0.95
SENSORS_PER_TILE = 512


def _field_to_numpy(structs: pa.StructArray, name: str) -> np.ndarray:
    return structs.field(name).to_numpy(zero_copy_only=False)


def _proximity_mask(sensors: pa.StructArray, rows: slice, columns: slice) -> np.ndarray:
    site_ids = _field_to_numpy(sensors, "site_id")
    lat = np.radians(_field_to_numpy(sensors, "lat"))
    lon = np.radians(_field_to_numpy(sensors, "lon"))
    hav_lat, hav_lon = (
        np.sin((angle[rows, None] - angle[columns]) / 2) ** 2 for angle in (lat, lon)
    )
    haversine = hav_lat + np.outer(np.cos(lat[rows]), np.cos(lat[columns])) * hav_lon
    return (site_ids[rows, None] == site_ids[columns]) | (
        haversine <= np.sin(MAX_DISTANCE_M / EARTH_RADIUS_M / 2) ** 2
    )


def _correlation_mask(
    sensors: pa.StructArray, rows: slice, columns: slice
) -> np.ndarray:
    lengths = sensors.field("series").value_lengths().to_numpy()
    points = sensors.field("series").flatten()
    sensor_idx = np.repeat(np.arange(len(sensors)), lengths)
    days, day_idx = np.unique(_field_to_numpy(points, "day"), return_inverse=True)
    vwc = _field_to_numpy(points, "vwc")
    present, centered = np.zeros((2, len(sensors), len(days)))
    present[sensor_idx, day_idx] = 1
    centered[sensor_idx, day_idx] = (
        vwc - (np.bincount(sensor_idx, vwc) / lengths)[sensor_idx]
    )
    n_shared_days = present[rows] @ present[columns].T

    def pairwise_mean(row_values: np.ndarray, column_values: np.ndarray) -> np.ndarray:
        return (
            row_values[rows] @ column_values[columns].T / np.maximum(n_shared_days, 1)
        )

    mean_x = pairwise_mean(centered, present)
    mean_y = pairwise_mean(present, centered)
    variance_x = pairwise_mean(centered**2, present) - mean_x**2
    variance_y = pairwise_mean(present, centered**2) - mean_y**2
    is_correlated = pairwise_mean(
        centered, centered
    ) - mean_x * mean_y >= MIN_CORRELATION * np.sqrt(np.abs(variance_x * variance_y))
    return (
        is_correlated
        & (n_shared_days >= MIN_SHARED_DAYS)
        & (np.minimum(variance_x, variance_y) >= MIN_STDDEV**2)
    )


def _find_spanning_edges(
    tile_pairs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in tile_pairs:
        for left_tile, right_tile in zip(
            batch["sensors"], batch["other_sensors"], strict=True
        ):
            sensors = pa.concat_arrays([left_tile.values, right_tile.values])
            n_left = len(left_tile)
            tile_slices = slice(None, n_left), slice(n_left, None)
            left_idx, right_idx = np.nonzero(
                _proximity_mask(sensors, *tile_slices)
                & _correlation_mask(sensors, *tile_slices)
            )
            roots = local_connected_components(
                len(sensors), left_idx, right_idx + n_left
            )
            non_root_idx = np.flatnonzero(roots != np.arange(len(sensors)))
            sensor_ids = sensors.field("sensor")
            yield pa.record_batch(
                {
                    "left": sensor_ids.take(non_root_idx),
                    "right": sensor_ids.take(roots[non_root_idx]),
                }
            )


def _bounds_aggregates() -> list[Column]:
    """Return aggregates for the ``low_`` and ``high_`` bounds of a tile's days and positions (in whole metres)."""
    position = grid_cell("lat", "lon", 1.0)
    ranges = {axis: (position[axis], position[axis] + 1) for axis in "xyz"}
    ranges["day"] = F.array_min("series.day"), F.array_max("series.day") + 1
    lower_bounds = [
        F.min(low).alias(f"low_{axis}") for axis, (low, _) in ranges.items()
    ]
    return lower_bounds + [
        F.max(high).alias(f"high_{axis}") for axis, (_, high) in ranges.items()
    ]


def _is_candidate_pair() -> Column:
    """Check whether two tiles' bounds are within ``MAX_DISTANCE_M`` and overlap by at least ``MIN_SHARED_DAYS``."""

    def gap(axis: str) -> Column:
        return F.greatest(f"low_{axis}", f"other_low_{axis}") - F.least(
            f"high_{axis}", f"other_high_{axis}"
        )

    return (
        sum(F.greatest(gap(axis), F.lit(0)) ** 2 for axis in "xyz") <= MAX_DISTANCE_M**2
    ) & (gap("day") <= -MIN_SHARED_DAYS)


def _candidate_tile_pairs(series: DataFrame, sensors_per_tile: int) -> DataFrame:
    """Return ``sensors`` and ``other_sensors`` for each unordered pair of tiles that may contain matching sensors."""
    # A site without coordinates can only match itself, so it gets its own synthetic cell outside the valid grid range.
    sentinel_x = 2 * EARTH_RADIUS_M // MAX_DISTANCE_M
    fallback_cell = F.expr(
        f"named_struct('x', {sentinel_x}, 'y', 0, 'z', shiftright(xxhash64(site_id), 1))"
    )
    cell = F.when(F.col("lat").isNull(), fallback_cell).otherwise(
        grid_cell("lat", "lon", MAX_DISTANCE_M + 1.0)
    )
    gridded_df = series.withColumn("cell", cell)
    tile_counts = gridded_df.groupBy("cell").agg(
        F.ceil(F.count("*") / sensors_per_tile).alias("n_tiles")
    )
    tiles = stage(
        gridded_df.join(tile_counts, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("sensor"), "n_tiles").alias("tile"))
        .agg(
            F.collect_list(F.struct(*series.columns)).alias("sensors"),
            *_bounds_aggregates(),
        )
    )
    tile_bounds = tiles.drop("sensors")
    tile_sensors = tiles.select("cell", "tile", "sensors")

    def add_other_prefix(df: DataFrame) -> DataFrame:
        return df.toDF(*[f"other_{column}" for column in df.columns])

    return (
        tile_bounds.withColumn(
            "other_cell", F.explode(neighbor_cells("cell", (-1, 0, 1)))
        )
        .join(add_other_prefix(tile_counts), "other_cell")
        .repartition("cell", "tile")
        .withColumn(
            "other_tile", F.explode(F.sequence(F.lit(0), F.col("other_n_tiles") - 1))
        )
        .filter(F.struct("cell", "tile") <= F.struct("other_cell", "other_tile"))
        .join(add_other_prefix(tile_bounds), ["other_cell", "other_tile"])
        .filter(_is_candidate_pair())
        .join(tile_sensors.hint("merge"), ["cell", "tile"])
        .join(
            add_other_prefix(tile_sensors).hint("merge"), ["other_cell", "other_tile"]
        )
        .select("sensors", "other_sensors")
    )


def find_coherent_groups(
    daily_values: DataFrame, sites: DataFrame, sensors_per_tile: int = SENSORS_PER_TILE
) -> DataFrame:
    """Assign each sensor to its connected component of nearby, correlated sensors, labelled by the minimum sensor id."""
    series = stage(
        daily_values.groupBy("sensor", "site_id")
        .agg(
            F.collect_list(F.struct(F.unix_date("date").alias("day"), "vwc")).alias(
                "series"
            )
        )
        .join(get_site_coordinates(sites), "site_id", "left")
    )
    eligible_df = series.filter(F.size("series") >= MIN_SHARED_DAYS)
    edges = _candidate_tile_pairs(eligible_df, sensors_per_tile).mapInArrow(
        _find_spanning_edges, "left string, right string"
    )
    components = connected_components(edges).withColumnRenamed("node", "sensor")
    labelled_df = series.join(components, "sensor", "left")
    members = stage(
        labelled_df.select(
            "sensor", "site_id", F.coalesce("component", "sensor").alias("component")
        )
    )
    group_aggs = {
        "group_id": F.min("sensor"),
        "group_size": F.count("*"),
        "n_sites": F.count_distinct("site_id"),
    }
    groups = stage(
        members.groupBy("component").agg(
            *[expr.alias(name) for name, expr in group_aggs.items()]
        )
    )
    hot_keys = find_hot_keys(groups, "component", "group_size", members.count())
    return skew_join(members, groups, "component", "sensor", hot_keys).select(
        "sensor", *group_aggs
    )
