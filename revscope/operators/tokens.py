"""One row per element of an array column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def each_token(df: DataFrame, keep: Sequence[str], array: Column | str, alias: str) -> DataFrame:
    """The ``keep`` columns with one row per element of ``array`` (named ``alias``).

    Rows whose array is empty or NULL give no row, as with ``explode``. It is written as
    ``explode_outer`` plus a NULL filter on the output because plain ``explode`` makes the
    optimizer add a ``size(array) > 0`` filter below the projection, which evaluates the
    whole array expression (for parsed revisions: the split category line) a second time.
    Array elements are never NULL here.
    """
    col = F.col(array) if isinstance(array, str) else array
    return df.select(*keep, F.explode_outer(col).alias(alias)).where(F.col(alias).isNotNull())
