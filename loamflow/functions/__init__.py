"""Column expressions that use only built-in Spark functions, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Return ``value`` as a column, treating a string as a column name."""
    return F.col(value) if isinstance(value, str) else value
