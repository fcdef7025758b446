"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 10_000


def wrap_rows_in_struct(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Wrap each row in a ``row`` struct to avoid column name collisions. Select ``row.*`` to unpack it."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, weight: str
) -> DataFrame:
    """Left join to a materialized lookup table with one row per key and that key's row count in column ``weight``.

    The ``BROADCAST_ROWS`` hottest keys are broadcast, so their rows are never shuffled. Any remaining keys use a
    shuffle join, and each accounts for at most ``1 / BROADCAST_ROWS`` of all rows. Null fields in a struct key
    compare equal.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, "left")
    hot_keys = F.broadcast(lookup.orderBy(F.desc(weight), key).limit(BROADCAST_ROWS))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "anti").join(lookup, key, "left")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def chunk_text(text: Column, length: int) -> Column:
    """Split text into chunks of ``length`` code points in one pass. Using ``substring`` would rescan it per chunk."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{length}}}+"), 0)
