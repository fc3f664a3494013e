"""Reshape tables from wide to long format for charts and per-variable analyses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

StackSpec = Mapping[str | int, Mapping[str, Column]]

SHORT_LABELS = {"vwc1": "VWC1", "vwc2": "VWC2", "lux": "LUX"}
DEPTH_COLUMNS = {1: "vwc1", 2: "vwc2"}


def stack(
    df: DataFrame, id_columns: Sequence[str], label_column: str, spec: StackSpec
) -> DataFrame:
    """Return one row per input row and ``spec`` entry, with its key in ``label_column`` and its values as columns."""
    structs = [
        F.struct(
            F.lit(key).alias(label_column),
            *[value.alias(name) for name, value in values.items()],
        )
        for key, values in spec.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*structs)))


def stack_aggregates(
    df: DataFrame, keys: Sequence[str], label_column: str, spec: StackSpec
) -> DataFrame:
    """Compute all aggregates in ``spec`` in a single wide aggregation, then unpivot the results with ``stack``."""
    wide_df = df.groupBy(*keys).agg(
        *[
            value.alias(f"{name}_{key}")
            for key, values in spec.items()
            for name, value in values.items()
        ]
    )
    result_spec = {
        key: {name: F.col(f"{name}_{key}") for name in values}
        for key, values in spec.items()
    }
    return stack(wide_df, keys, label_column, result_spec)


def unpivot_series(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    value_name: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into rows, with the column name in ``variable``. Null values are kept."""
    return df.unpivot(list(id_columns), list(columns), "variable", value_name)


def relabel_variables(long_df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Replace the column names in ``variable`` with display labels."""
    return long_df.replace(dict(labels), subset=["variable"])


def unpivot_depths(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per probe with a non-null ``value``, where ``depth`` is 1 for shallow and 2 for deep."""
    spec = {depth: {"value": F.col(column)} for depth, column in DEPTH_COLUMNS.items()}
    return stack(df, id_columns, "depth", spec).filter(F.col("value").isNotNull())
