"""CSV output writers shared by jobs that read Parquet tables and jobs that read downloaded files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from loamflow.operators import gapfill, weather
from loamflow.operators.timegrid import sort_series
from loamflow.parallel import run_concurrently
from loamflow.sources.csv_tables import write_table_csv


def write_tables(output_dir: str, **tables: DataFrame) -> None:
    """Write the tables concurrently, each as CSV to ``<output_dir>/<name>``."""
    write_tasks = [
        partial(write_table_csv, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks)


def write_filled_series(
    filled: DataFrame,
    output_dir: str,
    group_keys: Sequence[str] = (),
    **reports: DataFrame,
) -> None:
    """Publish ``filled_series``, ``lux_series`` and ``missingness_by_sensor``. The first two share one sort."""
    keys = [*group_keys, "sensor"]
    sorted_df = sort_series(filled, keys).persist()
    missingness_df = gapfill.missingness_by_sensor(filled, keys).orderBy(*keys)
    lux_df = gapfill.lux_series(sorted_df, group_keys)
    try:
        write_tables(
            output_dir,
            filled_series=sorted_df,
            lux_series=lux_df,
            missingness_by_sensor=missingness_df,
            **reports,
        )
    finally:
        sorted_df.unpersist()


def write_combined_weather(
    combined_df: DataFrame,
    output_dir: str,
    keys: Sequence[str] = ("site_id",),
    **reports: DataFrame,
) -> None:
    """Publish ``combined_weather`` and ``weather_missingness``."""
    sorted_df = sort_series(combined_df, keys, "bin_start")
    missingness_df = weather.compute_overall_missingness(combined_df, keys)
    write_tables(
        output_dir,
        combined_weather=sorted_df,
        weather_missingness=missingness_df,
        **reports,
    )
