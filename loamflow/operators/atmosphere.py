"""Vapour pressure and reference evapotranspiration, following FAO-56 (Allen et al., 1998).

Temperatures are in °C, pressures in kPa, wind in m/s and radiation in MJ/m² per day. A formula with a
null input, a zero divisor or a non-finite result returns null.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.functions.missing import finite
from loamflow.functions.stats import clamp

# Tetens' equation: es = TETENS_KPA * exp(TETENS_SLOPE * t / (t + TETENS_OFFSET_C)).
TETENS_KPA = 0.6108
TETENS_SLOPE = 17.27
TETENS_OFFSET_C = 237.3

# W/m² per lux, the fraction of solar radiation absorbed by grass, and the psychrometric constant in kPa/°C.
WATTS_PER_LUX = 0.0079
ABSORBED_FRACTION = 0.77
GAMMA = 0.066

# Multiplier on mean irradiance used by the existing site series. Consistent units would require
# 86,400 (seconds per day); with 8, the radiation term is negligible.
DEFAULT_DURATION = 8.0

# The solar constant in MJ/m² per minute and the Stefan-Boltzmann constant in MJ/m²/K⁴ per day.
SOLAR_CONSTANT = 0.082
STEFAN_BOLTZMANN = 4.903e-9

# FAO-56 defaults for missing measurements: pressure, wind speed, and the Hargreaves coefficient for inland sites.
SEA_LEVEL_KPA = 101.3
DEFAULT_WIND_MS = 2.0
INLAND_RADIATION_FACTOR = 0.16


def _tetens(temperature: str) -> Column:
    t = F.col(temperature)
    return finite(
        TETENS_KPA * F.exp(F.try_divide(TETENS_SLOPE * t, t + TETENS_OFFSET_C))
    )


def saturation_vapor_pressure(
    weather: DataFrame, temperature: str = "air_temp"
) -> DataFrame:
    """Add ``es``, the saturation vapour pressure."""
    return weather.withColumn("es", _tetens(temperature))


def impute_vapor_pressure(weather: DataFrame) -> DataFrame:
    """Estimate a missing ``vp`` from relative humidity and ``es``."""
    return weather.withColumn(
        "vp", F.coalesce("vp", finite(F.col("rh") / 100 * F.col("es")))
    )


def vapor_pressure_deficit(weather: DataFrame) -> DataFrame:
    """Add ``vpd``, the vapour pressure deficit. It can be negative when the instruments disagree."""
    return weather.withColumn("vpd", finite(F.col("es") - F.col("vp")))


def net_radiation(
    days: DataFrame,
    watts_per_lux: float = WATTS_PER_LUX,
    duration: float = DEFAULT_DURATION,
) -> DataFrame:
    """Add incoming radiation ``rs``, derived from mean ``lux``, and absorbed radiation ``rn``."""
    incoming = days.withColumn(
        "rs", finite(F.col("lux") * watts_per_lux * duration / 1e6)
    )
    return incoming.withColumn("rn", F.col("rs") * ABSORBED_FRACTION)


def vapor_pressure_slope(days: DataFrame) -> DataFrame:
    """Add ``delta``, the slope of ``es`` with respect to temperature ``t`` (equation 13)."""
    return days.withColumn(
        "delta",
        finite(F.try_divide(4098 * F.col("es"), (F.col("t") + TETENS_OFFSET_C) ** 2)),
    )


def penman_monteith_et0(days: DataFrame, gamma: Column | float = GAMMA) -> DataFrame:
    """Add ``et0`` in mm per day (equation 6, without soil heat flux). It is not floored at 0."""
    t = F.col("t")
    u2 = F.col("u2")
    delta = F.col("delta")
    radiation_term = 0.408 * delta * F.col("rn")
    aerodynamic_term = (
        gamma * F.try_divide(F.lit(900), t + 273) * u2 * (F.col("es") - F.col("ea"))
    )
    et0 = F.try_divide(
        radiation_term + aerodynamic_term, delta + gamma * (1 + 0.34 * u2)
    )
    return days.withColumns({"gamma": F.lit(gamma), "et0": finite(et0)})


def evapotranspiration_terms(
    days: DataFrame, duration: float = DEFAULT_DURATION
) -> DataFrame:
    """Add ``et0`` and all its intermediate terms, computed from ``t``, ``u2``, ``ea`` and ``lux``."""
    with_es = saturation_vapor_pressure(net_radiation(days, duration=duration), "t")
    return penman_monteith_et0(vapor_pressure_slope(with_es))


def extraterrestrial_radiation(days: DataFrame) -> DataFrame:
    """Add ``ra``, the top-of-atmosphere solar radiation at ``lat`` on ``date`` (equations 21 to 25)."""
    day_angle = F.dayofyear("date") * (2 * math.pi / 365)
    lat = F.radians("lat")
    declination = 0.409 * F.sin(day_angle - 1.39)
    sunset_angle = F.acos(clamp(-F.tan(lat) * F.tan(declination), -1, 1))
    exposure = sunset_angle * F.sin(lat) * F.sin(declination) + F.cos(lat) * F.cos(
        declination
    ) * F.sin(sunset_angle)
    return days.withColumn(
        "ra",
        24 * 60 / math.pi * SOLAR_CONSTANT * (1 + 0.033 * F.cos(day_angle)) * exposure,
    )


def wind_at_two_metres(wind: Column, height_m: Column) -> Column:
    """Convert wind speed at ``height_m`` to 2 m using the logarithmic profile over short grass (equation 47)."""
    return F.when(height_m != 2, wind * 4.87 / F.log(67.8 * height_m - 5.42)).otherwise(
        wind
    )


def pressure_at_elevation(elevation_m: Column) -> Column:
    """Return the standard atmospheric pressure in kPa at the given elevation (equation 7)."""
    return SEA_LEVEL_KPA * ((293 - 0.0065 * elevation_m) / 293) ** 5.26


def standard_evapotranspiration(days: DataFrame) -> DataFrame:
    """Add ``ra``, ``rn`` and ``et0`` using the full FAO-56 daily procedure, including the radiation balance.

    Requires ``lat``, ``date``, ``t_min`` and ``t_max``. A null ``ea``, ``u2``, ``pressure`` or ``rs``
    is imputed as FAO-56 recommends.
    """
    t_min, t_max = F.col("t_min"), F.col("t_max")
    imputed_inputs = {
        "t": (t_min + t_max) / 2,
        "ea": F.coalesce("ea", _tetens("t_min")),
        "u2": F.coalesce("u2", F.lit(DEFAULT_WIND_MS)),
        "pressure": F.coalesce("pressure", F.lit(SEA_LEVEL_KPA)),
        "rs": F.coalesce(
            "rs", INLAND_RADIATION_FACTOR * F.sqrt(t_max - t_min) * F.col("ra")
        ),
    }
    elevation_m = 293 / 0.0065 * (1 - (F.col("pressure") / SEA_LEVEL_KPA) ** (1 / 5.26))
    relative_shortwave = clamp(
        F.try_divide("rs", (0.75 + 2e-5 * elevation_m) * F.col("ra")), 0.3, 1
    )
    emitted_longwave = (
        STEFAN_BOLTZMANN * ((t_min + 273.16) ** 4 + (t_max + 273.16) ** 4) / 2
    )
    net_longwave = (
        emitted_longwave
        * (0.34 - 0.14 * F.sqrt("ea"))
        * (1.35 * relative_shortwave - 0.35)
    )
    daily_terms = {
        "rn": finite(ABSORBED_FRACTION * F.col("rs") - net_longwave),
        "es": (_tetens("t_min") + _tetens("t_max")) / 2,
    }
    return (
        extraterrestrial_radiation(days)
        .withColumns(imputed_inputs)
        .transform(saturation_vapor_pressure, "t")
        .transform(vapor_pressure_slope)
        .withColumns(daily_terms)
        .transform(penman_monteith_et0, gamma=0.000665 * F.col("pressure"))
    )
