"""Data quality checks for weather stations: fault flags and location history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamflow.functions.geo import quantize_coordinate
from loamflow.functions.missing import SENTINEL, any_of, finite, null_if_equal
from loamflow.operators.joins import join_lookup
from loamflow.operators.timegrid import add_utc_date
from loamflow.schemas import STATION_MEASURES

FAULT_FLAGS = (
    "no_time",
    "unknown_station",
    "no_position",
    "sentinel",
    "non_finite",
    "impossible",
)


def flag_faults(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add a boolean column for each of ``FAULT_FLAGS``, plus ``faulty``, which is true if any flag is set."""
    cleaned = {
        column: null_if_equal(finite(column), SENTINEL)
        for column in ("lat", "lon", *STATION_MEASURES)
    }
    flags = {
        "no_time": F.col("ts").isNull(),
        "unknown_station": F.col("listed").isNull(),
        "no_position": cleaned["lat"].isNull() | cleaned["lon"].isNull(),
        "sentinel": any_of(F.col(measure) == SENTINEL for measure in STATION_MEASURES),
        "non_finite": any_of(
            F.col(measure).isNotNull() & finite(measure).isNull()
            for measure in STATION_MEASURES
        ),
        "impossible": any_of(
            [
                cleaned["rh"] > 100,
                *[cleaned[measure] < 0 for measure in ("rh", "rain", "vp", "wind")],
            ]
        ),
    }
    station_lookup = stations.select("station_id", F.lit(True).alias("listed"))
    flagged = join_lookup(readings, station_lookup, "station_id", "left").withColumns(
        flags
    )
    return flagged.select(
        *readings.columns, *FAULT_FLAGS, any_of(map(F.col, FAULT_FLAGS)).alias("faulty")
    )


def summarize_station_locations(readings: DataFrame) -> DataFrame:
    """Summarize reading counts and time ranges per station and 0.01-degree grid cell."""
    cell_keys = ["station_id", "lat_cell", "lon_cell"]
    is_valid = (
        F.col("ts").isNotNull()
        & F.col("lat").between(-90, 90)
        & F.col("lon").between(-180, 180)
    )
    cell_stats = (
        add_utc_date(readings.filter(is_valid))
        .withColumns(
            {
                f"{axis}_cell": quantize_coordinate(axis).cast("int")
                for axis in ("lat", "lon")
            }
        )
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("n_readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("date").alias("n_days"),
        )
    )
    rank_key = F.struct((-F.col("n_readings")).alias("fewness"), "lat_cell", "lon_cell")
    main_cells = cell_stats.groupBy("station_id").agg(F.min(rank_key).alias("main"))
    return cell_stats.join(main_cells, "station_id").select(
        *cell_stats.columns, (rank_key == F.col("main")).alias("is_main")
    )
