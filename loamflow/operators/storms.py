"""Detect storms and dry spells, and measure the soil moisture response."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.clock import hour_number, hours
from loamflow.functions.missing import finite, plausible_vwc
from loamflow.operators.cleaning import drop_unidentified_readings
from loamflow.operators.joins import adaptive_salted_join, salted_join
from loamflow.operators.moments import deduplicate_readings
from loamflow.operators.ordered import add_run_ids
from loamflow.operators.timegrid import add_utc_date


def detect_rain_events(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Sessionize each station's positive rain readings into events with gaps of at most ``max_gap_hours``.

    Readings are pre-aggregated into bins of that length, since rain within one bin always belongs to the same event.
    """
    bins = (
        deduplicate_readings(readings, ["station_id"], ["rain"])
        .filter(finite("rain") > 0)
        .groupBy("station_id", F.floor(hour_number("ts") / max_gap_hours))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_wet"),
            F.sum("rain").alias("total_mm"),
            F.max("rain").alias("peak_mm"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("start_ts")
    is_same_event = F.col("start_ts") - F.lag("end_ts").over(station_window) <= hours(
        max_gap_hours
    )
    agg_funcs = {
        "start_ts": F.min,
        "end_ts": F.max,
        "n_wet": F.sum,
        "total_mm": F.sum,
        "peak_mm": F.max,
    }
    grouped_bins = add_run_ids(bins, is_same_event, station_window).groupBy(
        "station_id", "run"
    )
    return grouped_bins.agg(
        *[agg_func(column).alias(column) for column, agg_func in agg_funcs.items()]
    ).drop("run")


def join_storms_to_sensors(events: DataFrame, sensor_stations: DataFrame) -> DataFrame:
    """Join each event from ``detect_rain_events`` to every sensor mapped to its station."""
    return salted_join(events, sensor_stations, "station_id", "start_ts")


def compute_storm_response(
    storms: DataFrame, readings: DataFrame, before_hours: int = 6, after_hours: int = 24
) -> DataFrame:
    """Compute the pre-storm shallow VWC, its peak during or after the storm, and the rise, per sensor and storm.

    ``storms`` is the output of ``join_storms_to_sensors``. Each storm's time window is exploded into dates so that
    readings can be matched with an equi-join on sensor and date.
    """
    storm_keys = ["sensor", "start_ts"]
    ts, storm_start = F.col("ts"), F.col("start_ts")
    window_start = storm_start - hours(before_hours)
    window_end = F.col("end_ts") + hours(after_hours)
    storm_dates = storms.select(
        *storm_keys,
        "end_ts",
        F.explode(F.sequence(F.to_date(window_start), F.to_date(window_end))).alias(
            "date"
        ),
    )
    valid_readings = add_utc_date(
        drop_unidentified_readings(readings).filter(plausible_vwc("vwc1").isNotNull())
    )
    responses = (
        adaptive_salted_join(valid_readings, storm_dates, ["sensor", "date"])
        .filter(ts.between(window_start, window_end))
        .groupBy(*storm_keys)
        .agg(
            F.max(F.when(ts < storm_start, F.struct("ts", "seq", "vwc1"))).alias(
                "before"
            ),
            F.min(
                F.when(ts >= storm_start, F.struct(-F.col("vwc1"), "ts", "vwc1"))
            ).alias("peak"),
        )
    )
    return storms.join(responses, storm_keys, "left").select(
        *storm_keys,
        "total_mm",
        F.col("before.vwc1").alias("vwc_before"),
        F.col("peak.vwc1").alias("vwc_peak"),
        F.col("peak.ts").alias("peak_ts"),
        (F.col("peak.vwc1") - F.col("before.vwc1")).alias("rise"),
    )


def find_dry_spell_days(weather: DataFrame) -> DataFrame:
    """Return each site's dry dates, with the start and end of the run of consecutive dry days containing each."""
    spell_id = F.date_sub(
        "date", F.row_number().over(Window.partitionBy("site_id").orderBy("date"))
    )
    spell_window = Window.partitionBy("site_id", "spell")
    return (
        weather.filter(F.col("rain") <= 0)
        .withColumn("spell", spell_id)
        .select(
            "site_id",
            "date",
            F.min("date").over(spell_window).alias("start_date"),
            F.max("date").over(spell_window).alias("end_date"),
        )
    )


def drydown_rates(
    daily_vwc: DataFrame, weather: DataFrame, min_days: int = 4
) -> DataFrame:
    """Estimate ``retention``, the fraction of moisture retained per day, with a log-linear fit per sensor and dry spell."""
    return (
        daily_vwc.join(find_dry_spell_days(weather), ["site_id", "date"])
        .groupBy("sensor", "start_date", "end_date")
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("vwc", "date").alias("vwc_first"),
            F.exp(F.regr_slope(F.ln("vwc"), F.datediff("date", "start_date"))).alias(
                "retention"
            ),
        )
        .filter(F.col("n_days") >= min_days)
    )


def detect_unrecorded_rain(
    daily_vwc: DataFrame,
    forcing: DataFrame,
    min_rise: float = 2.0,
    min_sensors: int = 2,
) -> DataFrame:
    """Find dates when VWC rose at most of a site's shallow probes with no rain recorded that day or the day before.

    ``precipitation`` is the forcing table's value for that date, or null if there is no matching row.
    """
    sensor_window = Window.partitionBy("sensor").orderBy("date")
    is_consecutive = F.datediff("date", F.lag("date").over(sensor_window)) == 1
    rainy_days = forcing.filter(F.col("precipitation") > 0)
    rain_affected_days = rainy_days.select(
        "site_id", F.explode(F.array("date", F.date_add("date", 1))).alias("date")
    )
    return (
        daily_vwc.withColumn(
            "rise",
            F.when(is_consecutive, F.col("vwc") - F.lag("vwc").over(sensor_window)),
        )
        .groupBy("site_id", "date")
        .agg(
            F.count("rise").alias("n_sensors"),
            F.count_if(F.col("rise") >= min_rise).alias("n_wetted"),
            F.avg("rise").alias("mean_rise"),
        )
        .filter(
            (F.col("n_wetted") >= min_sensors)
            & (2 * F.col("n_wetted") > F.col("n_sensors"))
        )
        .join(rain_affected_days, ["site_id", "date"], "left_anti")
        .join(
            forcing.select("site_id", "date", "precipitation"),
            ["site_id", "date"],
            "left",
        )
    )
