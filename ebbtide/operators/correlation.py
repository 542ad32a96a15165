"""Find correlated symbols so that a portfolio can avoid duplicate exposure.

No qualifying pair may be missed, and each pair is correlated over its own common dates, which rules
out hashing and other approximate searches. Instead the correlation matrix is partitioned into
tiles of bounded size. Each task computes one tile with matrix products and emits only the
qualifying pairs; the others are never materialized as rows. It buffers one side of its tile in
memory and streams the other side and the output pairs in small batches.
"""

import math
from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.graphs import connected_components
from ebbtide.functions.skew import with_group_totals
from ebbtide.operators.signals import compute_reversal_series
from ebbtide.settings import AS_OF, EPSILON, Settings
from ebbtide.sources.bars import load_bars
from ebbtide.sources.storage import ensure_checkpoint_dir

# Symbols per side of a tile. Larger blocks shuffle less data; smaller ones increase parallelism.
MIN_BLOCK_SIZE = 1_000
MAX_BLOCK_SIZE = 8_000

# Symbols per side of a matrix product, and candidate pairs verified per batch. Together with the
# block size, they bound a task's memory usage regardless of how many pairs qualify.
PANEL_ROWS = 768
PAIR_BATCH_SIZE = 512

# A symbol may be missing this many of the usual trading days and still use the fast path.
MAX_MISSING_DAYS = 5


class _Calendar(NamedTuple):
    """Sorted days on which any symbol has a return, and a mask of those on which most symbols do."""

    days: np.ndarray
    is_usual: np.ndarray


class _Panel(NamedTuple):
    """A batch of symbols from one side of a tile, with a column per day. Missing days are zeros.

    Bounding ``vectors`` are set either for all symbols in the panel or for none.
    """

    is_left: bool
    is_right: bool
    symbols: pa.Array
    values: np.ndarray
    present: np.ndarray
    vectors: np.ndarray | None


def _load_past_year_returns(
    spark: SparkSession, data_dir: str, as_of: date, settings: Settings
) -> DataFrame:
    """Load one row per symbol with a bar in the past year, with arrays of its days and returns."""
    start = settings.lookback_start(as_of)
    year_start = max(start, Settings(lookback_years=1).lookback_start(as_of))
    # The year's first return needs the preceding bar, which may be anywhere in the lookback window.
    prior_bars = load_bars(spark, data_dir, start, year_start, latest_only=True)
    series = compute_reversal_series(
        prior_bars.unionByName(load_bars(spark, data_dir, year_start, as_of))
    )
    point = F.struct(F.unix_date("et_date").alias("day"), "log_return")
    return (
        series.filter(F.col("et_date") >= year_start)
        .groupBy("symbol")
        .agg(
            F.collect_list(F.when(F.col("log_return").isNotNull(), point)).alias(
                "points"
            )
        )
        .select(
            "symbol",
            F.col("points.day").alias("days"),
            F.col("points.log_return").alias("returns"),
        )
    )


def _tiles(returns: DataFrame, min_days: int) -> tuple[DataFrame, _Calendar]:
    """Hash symbols into blocks and create one partition per block pair, sorted left block first."""
    returns = returns.filter(F.size("days") >= min_days)
    n_symbols = returns.count()
    # Safe to collect: at most one row per day of the year.
    day_counts = sorted(
        returns.select(F.explode("days").alias("day")).groupBy("day").count().collect()
    )
    days, n_present = np.array(day_counts, "int64").reshape(-1, 2).T

    blocks_for_all_cores = math.isqrt(
        4 * returns.sparkSession.sparkContext.defaultParallelism
    )
    n_blocks = max(
        1,
        math.ceil(n_symbols / MAX_BLOCK_SIZE),
        min(n_symbols // MIN_BLOCK_SIZE, blocks_for_all_cores),
    )
    row_block = F.col("row_block")
    column_block = F.col("column_block")
    tiles = (
        returns.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("row_block", F.least("block", "other_block"))
        .withColumn("column_block", F.greatest("block", "other_block"))
        .withColumn(
            "tile", (column_block * (column_block + 1) / 2 + row_block).cast("int")
        )
        # Tiles are few and expensive, so partition by ID instead of hash to get one task per tile.
        .repartitionById(n_blocks * (n_blocks + 1) // 2, "tile")
        .sortWithinPartitions("block")
        .select(
            "symbol",
            "days",
            "returns",
            (F.col("block") == row_block).alias("is_left"),
            (F.col("block") == column_block).alias("is_right"),
        )
    )
    return tiles, _Calendar(days, n_present > n_symbols / 2)


def _compute_bounding_vectors(
    values: np.ndarray, present: np.ndarray, is_usual: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors whose dot products upper-bound positive correlations, and a validity mask.

    Aligning two symbols with nearly complete calendars drops only a few days. At worst these are
    a symbol's most extreme days, which bounds how far its variance can shrink and its mean can
    shift. Each vector is scaled for that worst case.
    """
    centred = values - present * (values.sum(axis=1) / present.sum(axis=1))[:, None]
    centred /= np.maximum(np.linalg.norm(centred, axis=1), EPSILON / 2)[:, None]
    largest_squares = np.sort(centred[:, is_usual] ** 2)[:, -MAX_MISSING_DAYS:]
    max_variance_loss = largest_squares.sum(axis=1) + (centred[:, ~is_usual] ** 2).sum(
        axis=1
    )
    mean_shift_term = (
        max_variance_loss
        * (MAX_MISSING_DAYS + present[:, ~is_usual].sum(axis=1))
        / max(min_days, 1)
    )
    min_variance = 1 - max_variance_loss - mean_shift_term

    n_missing = (~present[:, is_usual]).sum(axis=1)
    is_bounded = (n_missing <= MAX_MISSING_DAYS) & (min_variance >= 0.5)
    scale = np.sqrt(np.maximum(min_variance, 0.5))
    return (
        np.float32(
            np.column_stack([centred, np.sqrt(mean_shift_term)]) / scale[:, None]
        ),
        is_bounded,
    )


def _iter_panels(
    tile: Iterable[pa.RecordBatch], calendar: _Calendar, min_days: int, threshold: float
) -> Iterator[_Panel]:
    """Split a tile into panels of at most ``PANEL_ROWS`` symbols, yielding the left side first."""
    for batch in tile:
        for start in range(0, len(batch), PANEL_ROWS):
            rows = batch.slice(start, PANEL_ROWS)
            row_idx = np.repeat(np.arange(len(rows)), rows["days"].value_lengths())
            col_idx = np.searchsorted(calendar.days, rows["days"].flatten())
            values = np.zeros((len(rows), len(calendar.days)))
            present = np.zeros(values.shape, bool)
            values[row_idx, col_idx], present[row_idx, col_idx] = (
                rows["returns"].flatten(),
                True,
            )
            vectors, is_bounded = _compute_bounding_vectors(
                values, present, calendar.is_usual, min_days
            )
            is_bounded &= threshold > 0

            is_left = np.asarray(rows["is_left"])
            is_right = np.asarray(rows["is_right"])
            for side_mask in (is_left, ~is_left):
                for indices in map(
                    np.flatnonzero, (side_mask & is_bounded, side_mask & ~is_bounded)
                ):
                    if len(indices):
                        yield _Panel(
                            is_left[indices[0]],
                            is_right[indices[0]],
                            rows["symbol"].take(indices),
                            values[indices],
                            present[indices],
                            vectors[indices] if is_bounded[indices[0]] else None,
                        )


def _find_candidate_pairs(
    left: _Panel, right: _Panel, min_days: int, threshold: float
) -> np.ndarray:
    """Return a mask of the candidate pairs between two panels, with no false negatives.

    Uses single precision. Each tolerance exceeds the worst-case rounding error over a year of data.
    """
    if left.vectors is not None and right.vectors is not None:
        return left.vectors @ right.vectors.T > threshold - 0.001

    # Slow path: pairs with sparse calendars need six matrix products instead of one.
    x = np.float32(left.values)
    has_x = np.float32(left.present)
    y = np.float32(right.values).T
    has_y = np.float32(right.present).T

    # Missing days are zeros, so these products are sums over each pair's common days.
    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = n * (x**2 @ has_y)
    squares_y = n * (has_x @ y**2)
    covariance = n * (x @ y) - sum_x * sum_y
    denominator = np.sqrt(np.abs((squares_x - sum_x**2) * (squares_y - sum_y**2)))
    tolerance = 0.01 * np.sqrt(squares_x * squares_y)
    return (n >= min_days) & (covariance + tolerance > threshold * denominator)


def _verify_candidate_pairs(
    left: _Panel, right: _Panel, min_days: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidates in double precision, centring each pair's returns over its common days."""
    is_candidate = _find_candidate_pairs(left, right, min_days, threshold)
    candidates = np.flatnonzero(
        np.triu(is_candidate, 1) if left is right else is_candidate
    )
    for start in range(0, len(candidates), PAIR_BATCH_SIZE):
        left_idx, right_idx = np.divmod(
            candidates[start : start + PAIR_BATCH_SIZE], len(right.symbols)
        )
        is_common = left.present[left_idx] & right.present[right_idx]
        n_days = np.maximum(is_common.sum(axis=1), 1)
        x = is_common * left.values[left_idx]
        y = is_common * right.values[right_idx]
        x -= is_common * (x.sum(axis=1) / n_days)[:, None]
        y -= is_common * (y.sum(axis=1) / n_days)[:, None]
        norm_x = np.linalg.norm(x, axis=1)
        norm_y = np.linalg.norm(y, axis=1)
        has_variance = np.minimum(norm_x, norm_y) > EPSILON * np.sqrt(n_days - 1)
        correlation = (x * y).sum(axis=1) / np.where(has_variance, norm_x * norm_y, 1.0)
        is_correlated = has_variance & (n_days >= min_days) & (correlation >= threshold)
        if is_correlated.any():
            yield pa.record_batch(
                {
                    "symbol": left.symbols.take(left_idx[is_correlated]),
                    "partner": right.symbols.take(right_idx[is_correlated]),
                    "n_days": n_days[is_correlated],
                    "correlation": np.minimum(correlation[is_correlated], 1.0),
                }
            )


def _iter_correlated_pairs(
    tile: Iterable[pa.RecordBatch], calendar: _Calendar, min_days: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each qualifying pair in a tile once. In a diagonal tile, symbols are on both sides."""
    left_panels = []
    for panel in _iter_panels(tile, calendar, min_days, threshold):
        if panel.is_left:
            left_panels.append(panel)
        if panel.is_right:
            for left in left_panels:
                yield from _verify_candidate_pairs(left, panel, min_days, threshold)


def _link_connected_symbols(pairs: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Link symbols to the smallest symbol in their connected component using union-find."""
    parents = {}

    def find_root(symbol: str) -> str:
        while symbol in parents:
            parents[symbol] = parents.get(parents[symbol], parents[symbol])
            symbol = parents[symbol]
        return symbol

    for batch in pairs:
        for symbol, partner in zip(
            np.asarray(batch["symbol"]), np.asarray(batch["partner"])
        ):
            roots = find_root(symbol), find_root(partner)
            if roots[0] != roots[1]:
                min_root, max_root = sorted(
                    roots, key=lambda root: (root is None, root)
                )
                parents[max_root] = min_root
    edges = {"symbol": list(parents), "root": [find_root(symbol) for symbol in parents]}
    return pa.record_batch(
        edges, pa.schema({"symbol": pa.string(), "root": pa.string()})
    )


def correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    min_days: int = 60,
    threshold: float = 0.7,
) -> DataFrame:
    """Return all symbol pairs whose past-year daily returns correlate at ``threshold`` or more.

    Correlation is computed over the dates on which both symbols have a return, and requires at
    least ``min_days`` such dates.
    """
    ensure_checkpoint_dir(spark)
    returns = _load_past_year_returns(spark, data_dir, as_of, settings).checkpoint()
    tiles, calendar = _tiles(returns, min_days)

    def find_tile_pairs(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_correlated_pairs(tile, calendar, min_days, threshold)

    return tiles.mapInArrow(
        find_tile_pairs,
        "symbol string, partner string, n_days bigint, correlation double",
    ).select(
        F.least("symbol", "partner").alias("symbol_a"),
        F.greatest("symbol", "partner").alias("symbol_b"),
        "n_days",
        "correlation",
    )


def correlation_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    min_days: int = 60,
    threshold: float = 0.7,
) -> DataFrame:
    """Cluster the past year's symbols into connected components of the correlated-pair graph.

    Picking one symbol per cluster diversifies a portfolio. Each cluster is identified by its
    smallest symbol. A symbol with no correlated pairs forms a singleton cluster.
    """
    ensure_checkpoint_dir(spark)
    returns = _load_past_year_returns(spark, data_dir, as_of, settings).checkpoint()
    tiles, calendar = _tiles(returns, min_days)

    def build_tile_edges(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Merging within the tile emits at most one edge per symbol, however dense a cluster is.
        yield _link_connected_symbols(
            _iter_correlated_pairs(tile, calendar, min_days, threshold)
        )

    edges = tiles.mapInArrow(build_tile_edges, "symbol string, root string")
    members = returns.join(
        connected_components(edges, "symbol"), "symbol", "left"
    ).select("symbol", F.coalesce("root", "symbol").alias("cluster_symbol"))
    members_with_size = with_group_totals(
        members, ["cluster_symbol"], "symbol", {"cluster_size": (F.sum, F.lit(1))}
    )
    return members_with_size.select("symbol", "cluster_symbol", "cluster_size")
