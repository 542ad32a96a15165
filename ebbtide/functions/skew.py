"""Salting helpers for aggregations and joins on skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. It
does not help a window, or a join whose other side was just aggregated by the same key. These
helpers cover both cases. Salts are hashes of the data, so a retried task gets the same rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Enough salt buckets to distribute one key across all cores of a large cluster.
MAX_SALT_BUCKETS = 8_192
MAX_HOT_KEYS = 10_000


def with_group_totals(
    df: DataFrame,
    keys: list[str],
    spread_by: str,
    totals: dict[str, tuple[Callable[[Column | str], Column], Column]],
) -> DataFrame:
    """Add group aggregates to every row without shuffling a whole group into one task.

    ``totals`` maps each output column name to ``F.sum``, ``F.min`` or ``F.max`` and its argument.
    Groups are salted by ``spread_by``; only their partial aggregates are combined in one task.
    """
    salted_df = df.withColumn(
        "slice", F.pmod(F.xxhash64(spread_by), F.lit(MAX_SALT_BUCKETS))
    )
    key_window = Window.partitionBy(*keys)
    totals_df = (
        salted_df.groupBy(*keys, "slice")
        .agg(*[agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items()])
        .withColumns(
            {
                name: agg_fn(name).over(key_window)
                for name, (agg_fn, _) in totals.items()
            }
        )
    )
    return salted_df.join(totals_df, [*keys, "slice"]).drop("slice")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
    rows_per_slice: int = 500_000,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``df`` by ``spread_by``.

    Only the ``lookup_df`` rows for hot keys are replicated, once per salt bucket. The hot key list
    is capped so that it can be broadcast. A key excluded by the cap accounts for less than
    ``1 / MAX_HOT_KEYS`` of the rows and is joined unsalted.
    """
    hot_keys = F.broadcast(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_slice).alias("n_slices"))
        .filter(F.col("n_slices") > 1)
        .orderBy(F.desc("n_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = F.least(F.coalesce("n_slices", F.lit(1)), F.lit(MAX_SALT_BUCKETS))
    salted_df = df.join(hot_keys, keys, "left").withColumn(
        "slice", F.pmod(F.xxhash64(spread_by), n_buckets)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    # Force a sort-merge join: broadcasting the salted side would put a hot key back into one task.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "slice"], how).drop(
        "slice", "n_slices"
    )
