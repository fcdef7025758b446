"""General-purpose DataFrame operations that are robust to key skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from gaugecast.functions.numbers import magnitude_bucket
from gaugecast.functions.rolling import RollingStatistics

GAUGE_KEYS = ["gauge_id"]
GAUGE_DAY_KEYS = ["gauge_id", "obs_date"]
NUM_SALT_BUCKETS = 1024

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_AGGREGATE_MERGE_TEMPLATES = {
    "sum": "{} + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from the DataFrame."""
    return [column for column in required if column not in df.columns]


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    if missing := missing_columns(df, required):
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def derive_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` expressions, followed by the ``columns`` expressions aliased to their keyword names."""
    return df.selectExpr(*kept, *(f"{sql} AS {name}" for name, sql in columns.items()))


def project_rolling(
    df: DataFrame, rolling: RollingStatistics, /, *kept: str, **columns: str
) -> DataFrame:
    """Compute the rolling statistics that ``columns`` depend on, then apply ``project``."""
    for step in rolling.steps_for(columns.values()):
        df = project(df, "*", **step)
    return project(df, *kept, **columns)


def aggregate(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by key expressions and compute named SQL aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Tied rows must be exact duplicates.

    Superseded rows are dropped before the shuffle. Fixed-width rows can use hash aggregation; other rows require
    a sort, in which case a per-key limit is faster.
    """
    if len(order) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema
    ):
        agg_exprs = {
            name: f"max_by({name}, {order[0]})"
            for name in df.columns
            if name not in keys
        }
        return aggregate(df, keys, **agg_exprs)
    return top_n_per_key(df, keys, ", ".join(f"{expr} DESC" for expr in order), 1)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, n: int, rank: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows per key, adding a row number column named ``rank`` if given.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    rank_col = rank or "_rank"
    ranked = derive_columns(
        df,
        **{
            rank_col: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
        },
    )
    return ranked.filter(f"{rank_col} <= {n}").drop("_rank")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    The ``salt`` expression distributes each key's rows across salt buckets. Lookup rows are replicated only to the
    buckets in use.
    """
    salted = derive_columns(df, _salt=f"pmod(hash({salt}), {NUM_SALT_BUCKETS})")
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_running_aggregates(
    df: DataFrame,
    /,
    *,
    keys: Sequence[str],
    order: str,
    block: str,
    **aggregations: tuple[str, str],
) -> DataFrame:
    """Add running aggregates for keys with unbounded row counts. Rows tied on ``order`` get the same result.

    Each aggregation pairs a function (``sum``, ``min`` or ``max``) with its input expression. ``block`` must be a
    non-null expression that is non-decreasing in ``order``. Each block is scanned independently and merged with the
    totals of the preceding blocks, so a task processes at most one block of a key, or that key's block totals.
    """
    partition_by = ", ".join(keys)
    prefix_window = f"OVER (PARTITION BY {partition_by} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_window = f"OVER (PARTITION BY {partition_by}, _block ORDER BY {order})"
    block_exprs = {}
    prefix_exprs = {}
    merge_exprs = {}
    for name, (func, expr) in aggregations.items():
        block_exprs[f"_{name}"] = f"{func}({expr})"
        prefix_exprs[f"_{name}"] = f"{func}(_{name}) {prefix_window}"
        merge_exprs[name] = _AGGREGATE_MERGE_TEMPLATES[func].format(
            f"{func}({expr}) {block_window}", f"_{name}"
        )
    block_rows = derive_columns(df, _block=block)
    prefix_totals = derive_columns(
        aggregate(block_rows, [*keys, "_block"], **block_exprs), **prefix_exprs
    )
    return derive_columns(
        block_rows.join(prefix_totals, [*keys, "_block"]), **merge_exprs
    ).drop("_block", *prefix_exprs)


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a column's non-null values for keys with unbounded row counts.

    A histogram of narrow value buckets locates the median. Only the buckets containing it are scanned value by value.
    """
    partition_by = ", ".join(keys)
    counts = aggregate(
        df.filter(f"{column} IS NOT NULL"), [*keys, column], _rows="count(*)"
    )
    counts = derive_columns(counts, _band=magnitude_bucket(column))
    buckets = derive_columns(
        aggregate(counts, [*keys, "_band"], _in_band="sum(_rows)"),
        _before=f"sum(_in_band) OVER (PARTITION BY {partition_by} ORDER BY _band) - _in_band",
        _half=f"sum(_in_band) OVER (PARTITION BY {partition_by}) / 2",
    )
    candidates = counts.join(
        buckets.filter("_half BETWEEN _before AND _before + _in_band"), [*keys, "_band"]
    )
    candidates = derive_columns(
        candidates,
        _through=f"_before + sum(_rows) OVER (PARTITION BY {partition_by}, _band ORDER BY {column})",
    )
    return aggregate(
        candidates.filter("_half BETWEEN _through - _rows AND _through"),
        keys,
        **{output_col: f"avg({column})"},
    )


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 2, least_tasks: int = 1
) -> DataFrame:
    """Repartition by key for work that is compute-intensive relative to its data size.

    Adaptive query execution sizes partitions by bytes and would coalesce this work into a few tasks. It preserves
    an explicit partition count, which here scales with both the cluster size and ``spark.sql.shuffle.partitions``.
    """
    return df.repartition(
        max(task_count(df.sparkSession, tasks_per_core), least_tasks), *keys
    )


def task_count(spark: SparkSession, tasks_per_core: int) -> int:
    """Return a task count that gives at least ``tasks_per_core`` per core and exceeds the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark would drop a repartition to exactly the shuffle partition count as redundant, then coalesce the partitions.
    return max(
        tasks_per_core * spark.sparkContext.defaultParallelism, shuffle_partitions + 1
    )
