"""Streaming weather aggregations per site. State is one row of running totals per site and day or hour."""

from pyspark.sql import DataFrame, SparkSession

from loamflow.operators.forcing import (
    aggregate_daily_weather,
    select_forcing_stations,
    filter_on_site,
)
from loamflow.operators.joins import join_lookup
from loamflow.operators.weather import (
    COMBINED_WEATHER_SCHEMA,
    merge_stations_with_vapor_terms,
    resample_and_pair_stations,
)
from loamflow.schemas import SITE_DAY_SCHEMA, double_fields
from loamflow.sources.store import UpsertTable
from loamflow.streaming.job import StreamingAggregationJob

_FORCING_WEATHER_SCHEMA = {
    **SITE_DAY_SCHEMA,
    **double_fields(
        "precipitation", "min_temperature", "max_temperature", "vpeff", "uavg"
    ),
}


class StreamingStationForcing(StreamingAggregationJob):
    """Aggregates a stream of station readings into daily forcing weather per site."""

    def __init__(self, spark: SparkSession, output_dir: str, sites: DataFrame):
        super().__init__(
            output_dir,
            UpsertTable(
                spark,
                f"{output_dir}/weather_days",
                _FORCING_WEATHER_SCHEMA,
                SITE_DAY_SCHEMA,
            ),
        )
        self.sites = sites

    def transform(self, stream_df: DataFrame) -> DataFrame:
        on_site_df = filter_on_site(
            join_lookup(stream_df, select_forcing_stations(self.sites), "station_id")
        )
        return aggregate_daily_weather(on_site_df, ["site_id"])


class StreamingStationMerge(StreamingAggregationJob):
    """Maintains best-available hourly weather per site. State holds both stations' totals, so either can arrive late."""

    def __init__(self, spark: SparkSession, output_dir: str, sites: DataFrame):
        hourly_table = UpsertTable(
            spark,
            f"{output_dir}/weather_hours",
            COMBINED_WEATHER_SCHEMA,
            ["site_id", "bin_start"],
        )
        super().__init__(output_dir, hourly_table)
        self.sites = sites

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return merge_stations_with_vapor_terms(
            resample_and_pair_stations(stream_df, self.sites, "1 hour")
        )
