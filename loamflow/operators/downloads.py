"""Merge and reconcile the primary and backup downloads of the same sensors at the reading level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.functions.missing import any_of
from loamflow.operators.cleaning import clean_sensor_values, drop_unidentified_readings
from loamflow.operators.moments import aggregate_in_partitions
from loamflow.schemas import SENSOR_MEASURES, double_fields

# Values from the primary download keep their seq, so that conflict resolution can be reapplied in any order.
CANDIDATE_SCHEMA = {
    "sensor": "string",
    "ts": "timestamp_ntz",
    **double_fields(*SENSOR_MEASURES),
    **{f"{measure}_seq": "bigint" for measure in SENSOR_MEASURES},
    "in_primary": "boolean",
    "in_backup": "boolean",
}


def to_candidates(download: DataFrame, primary: bool) -> DataFrame:
    """Clean a download and convert its rows to merge candidates that follow ``CANDIDATE_SCHEMA``."""
    seq = F.col("seq") if primary else F.lit(None).cast("bigint")
    return clean_sensor_values(drop_unidentified_readings(download)).select(
        "sensor",
        "ts",
        *SENSOR_MEASURES,
        *[
            F.when(F.col(measure).isNotNull(), seq).alias(f"{measure}_seq")
            for measure in SENSOR_MEASURES
        ],
        F.lit(primary).alias("in_primary"),
        F.lit(not primary).alias("in_backup"),
    )


def _latest_primary_value(measure: str) -> Column:
    return F.max_by(measure, f"{measure}_seq")


def _source_flag_aggregates() -> list[Column]:
    return [F.bool_or(flag).alias(flag) for flag in ("in_primary", "in_backup")]


def resolve_conflicts(candidates: DataFrame) -> DataFrame:
    """Deduplicate by sensor and timestamp, taking each measure's latest primary value, else its maximum backup value."""
    aggs = [
        *[
            F.coalesce(_latest_primary_value(measure), F.max(measure)).alias(measure)
            for measure in SENSOR_MEASURES
        ],
        *[
            F.max(f"{measure}_seq").alias(f"{measure}_seq")
            for measure in SENSOR_MEASURES
        ],
        *_source_flag_aggregates(),
    ]
    return aggregate_in_partitions(
        candidates, "sensor", "ts", lambda df, keys: df.groupBy(*keys).agg(*aggs)
    )


def to_merged_readings(resolved: DataFrame) -> DataFrame:
    """Convert resolved candidates to readings, with a ``source`` of ``primary``, ``backup`` or ``both``."""
    source = (
        F.when(~F.col("in_backup"), "primary")
        .when(~F.col("in_primary"), "backup")
        .otherwise("both")
    )
    return resolved.select("sensor", "ts", *SENSOR_MEASURES, source.alias("source"))


def reconcile(
    primary: DataFrame, backup: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Count each sensor's timestamps in one or both downloads, and those whose primary values changed or became null."""
    in_primary = F.col("in_primary")
    in_backup = F.col("in_backup")
    value_pairs = [
        (_latest_primary_value(measure), F.max(F.when(in_backup, F.col(measure))))
        for measure in SENSOR_MEASURES
    ]
    diffs = (
        to_candidates(primary, primary=True)
        .union(to_candidates(backup, primary=False))
        .groupBy("sensor", "ts")
        .agg(
            any_of(F.abs(new - old) > tolerance for new, old in value_pairs).alias(
                "changed"
            ),
            any_of(new.isNull() & old.isNotNull() for new, old in value_pairs).alias(
                "blanked"
            ),
            *_source_flag_aggregates(),
        )
    )
    backup_only_ts = F.when(~in_primary, F.col("ts"))
    return diffs.groupBy("sensor").agg(
        F.count_if(~in_backup).alias("n_primary_only"),
        F.count(backup_only_ts).alias("n_backup_only"),
        F.count_if(in_primary & in_backup).alias("n_both"),
        F.count_if("changed").alias("n_changed"),
        F.count_if(in_primary & F.col("blanked")).alias("n_blanked"),
        F.min(backup_only_ts).alias("first_lost"),
        F.max(backup_only_ts).alias("last_lost"),
    )
