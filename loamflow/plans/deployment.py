"""Derived tables shared by multiple jobs."""

from functools import cached_property

from pyspark.sql import DataFrame

from loamflow.operators import (
    evapotranspiration,
    fleet,
    forcing,
    gapfill,
    soil,
    weather,
)
from loamflow.schemas import STATION_MEASURES
from loamflow.sources.tables import InputTables


class Deployment(InputTables):
    """A deployment's input and derived tables. Each DataFrame is built lazily on first access."""

    @cached_property
    def forcing_readings(self) -> DataFrame:
        """Station readings, with only the columns needed for forcing treated as required."""
        return self.read("station_readings", optional=["seq", "pressure", "rh"])

    @cached_property
    def weather_days(self) -> DataFrame:
        """Daily forcing data per site."""
        return forcing.station_forcing(self.forcing_readings, self.sites)

    @cached_property
    def file_days(self) -> DataFrame:
        """Totals per sensor file and date."""
        return soil.aggregate_file_day_totals(
            soil.parse_soil_timestamps(self.soil_lines)
        )

    def soil_days(self, file_day_totals: DataFrame) -> DataFrame:
        """Return daily soil moisture for registered sensors, with ``site_id``."""
        return fleet.with_site_id(
            soil.compute_daily_soil_moisture(file_day_totals), self.sensors
        )

    @cached_property
    def sensor_forcing(self) -> DataFrame:
        """Daily forcing data per sensor."""
        return forcing.sensor_forcing(self.weather_days, self.soil_days(self.file_days))

    @cached_property
    def filled_series(self) -> DataFrame:
        """Gap-filled daily series per sensor."""
        return gapfill.gap_fill_sensors(self.sensor_readings, self.backup_readings)

    @cached_property
    def site_light(self) -> DataFrame:
        """Gap-filled daily illuminance for registered sensors, with ``site_id``."""
        return fleet.with_site_id(gapfill.lux_series(self.filled_series), self.sensors)

    def combined_weather(self, step: str = "24 hours") -> DataFrame:
        """Return the legacy two-station weather series. All measure columns are optional in the input."""
        readings = self.read(
            "station_readings", optional=["seq", "lat", "lon", *STATION_MEASURES]
        )
        return weather.gap_fill_weather(readings, self.sites, self.stations, step)

    @cached_property
    def clean_weather(self) -> DataFrame:
        """Cleaned daily two-station weather series."""
        return weather.clean_daily_weather(self.station_readings, self.sites)

    @cached_property
    def hourly_grid(self) -> DataFrame:
        """Station readings, cleaned and resampled to hourly bins."""
        return weather.clean_and_resample(self.station_readings, "1 hour")

    @cached_property
    def sensor_et0(self) -> DataFrame:
        """Daily evapotranspiration per sensor, with the site's rainfall."""
        return evapotranspiration.sensor_et0(self.clean_weather, self.site_light)

    @cached_property
    def day_values(self) -> DataFrame:
        """Daily shallow VWC for registered sensors, joined with sensor metadata."""
        return soil.compute_daily_shallow_vwc(self.sensor_readings, self.sensors)

    @cached_property
    def sensor_stations(self) -> DataFrame:
        """Mapping from each registered sensor to its site's preferred station."""
        return fleet.sensor_stations(self.sensors, self.sites)
