"""Detect sensor and site-wide outages, and measure their coverage in the backup (earlier) download."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.clock import HOUR_SECONDS, hour_number, hours, seconds_between
from loamflow.operators.cleaning import drop_unidentified_readings
from loamflow.operators.joins import adaptive_salted_join
from loamflow.operators.timegrid import add_utc_date


def find_outages(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return the gaps longer than ``min_hours`` between consecutive readings of each sensor.

    Such a gap cannot fit in a bin of ``min_hours``, so only each bin's first and last timestamps are shuffled.
    """
    bins = (
        drop_unidentified_readings(readings)
        .groupBy("sensor", F.floor(hour_number("ts") / min_hours))
        .agg(F.min("ts").alias("next_seen"), F.max("ts").alias("bin_end"))
    )
    last_seen = F.lag("bin_end").over(Window.partitionBy("sensor").orderBy("next_seen"))
    return (
        bins.select("sensor", last_seen.alias("last_seen"), "next_seen")
        .filter(F.col("next_seen") - F.col("last_seen") > hours(min_hours))
        .withColumn("hours", seconds_between("last_seen", "next_seen") / HOUR_SECONDS)
    )


def count_recoverable(outages: DataFrame, backup: DataFrame) -> DataFrame:
    """Add ``n_recoverable`` to the output of ``find_outages``: the count of distinct backup timestamps in each outage.

    Outages are exploded by date so that they can be joined on sensor and date.
    """
    join_keys = ["sensor", "date"]
    outage_days = outages.withColumn(
        "date", F.explode(F.sequence(F.to_date("last_seen"), F.to_date("next_seen")))
    )
    backup_readings = add_utc_date(drop_unidentified_readings(backup)).select(
        *join_keys, "ts", F.monotonically_increasing_id().alias("seq")
    )
    recoverable_counts = (
        adaptive_salted_join(backup_readings, outage_days.drop("hours"), join_keys)
        .filter((F.col("ts") > F.col("last_seen")) & (F.col("ts") < F.col("next_seen")))
        .groupBy("sensor", "last_seen")
        .agg(F.count_distinct("ts").alias("n_recoverable"))
    )
    return outages.join(recoverable_counts, ["sensor", "last_seen"], "left").fillna(
        {"n_recoverable": 0}
    )


def site_wide_gaps(
    primary: DataFrame, backup: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return date ranges missing from the primary download for all of a site's sensors, with the likely ``cause``."""

    def select_sensor_dates(readings: DataFrame, is_primary: bool) -> DataFrame:
        return add_utc_date(drop_unidentified_readings(readings)).select(
            "sensor", "date", F.lit(is_primary).alias("is_primary")
        )

    site_days = (
        select_sensor_dates(primary, True)
        .union(select_sensor_dates(backup, False))
        .distinct()
        .join(sensors, "sensor")
        .groupBy("site_id", "date")
        .agg(
            F.bool_or("is_primary").alias("present"),
            F.bool_or(~F.col("is_primary")).cast("int").alias("backed"),
        )
    )
    site_window = Window.partitionBy("site_id").orderBy("date")
    previous_date = F.lag("date").over(site_window)
    backup_days_in_gap = (
        F.col("backed_so_far")
        - F.col("backed")
        - F.lag("backed_so_far").over(site_window)
    )
    gaps = (
        site_days.withColumn("backed_so_far", F.sum("backed").over(site_window))
        .filter("present")
        .select(
            "site_id",
            F.date_add(previous_date, 1).alias("start_date"),
            F.date_sub("date", 1).alias("end_date"),
            (F.datediff("date", previous_date) - 1).cast("bigint").alias("n_days"),
            backup_days_in_gap.alias("n_backup_days"),
        )
        .filter(F.col("n_days") > 0)
    )
    n_backup_days = F.col("n_backup_days")
    return gaps.withColumn(
        "cause",
        F.when(n_backup_days == F.col("n_days"), "download")
        .when(n_backup_days == 0, "outage")
        .otherwise("mixed"),
    )
