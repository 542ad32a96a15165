"""Replay the daily run over the lookback, carrying each day's positions and equity forward.

The backtest trades fractional shares immediately on every signal. The daily run sizes whole shares
from the previous day's equity, only closes the position on a signal flip, cannot always go short,
and fills a day later. This job simulates performance under those rules.

Signals and prices are computed once per symbol. Only state updates are sequential, and only within
an account. Accounts are therefore hash-partitioned into groups, and each group is simulated day by
day with vectorized operations. A symbol's prices are replicated once per group, regardless of how
many of its accounts hold it. Prices are streamed one month at a time, so a task keeps only its
positions and that month in memory.
"""

from bisect import bisect_left
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.skew import salted_join
from ebbtide.operators.portfolio import HOLDERS_PER_SLICE, resolve_account_holdings
from ebbtide.operators.rebalance import closed_bar_signals
from ebbtide.settings import AS_OF, Settings
from ebbtide.sources.bars import load_bars
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    ASSETS_SCHEMA,
    MARKET_SESSIONS_SCHEMA,
    UNIVERSE_SCHEMA,
    WEIGHTS_SCHEMA,
)
from ebbtide.sources.storage import ensure_checkpoint_dir, new_output_dir

HOLDINGS_PER_GROUP = 5_000
DAYS_PER_PERIOD = 21
# Sentinel period that sorts a group's holdings before its first period of prices.
HOLDINGS_PERIOD = -1
# Quantities are stored as doubles, and the difference between any two must fit in a long.
MAX_SHARES = 2.0**61

TRANSITIONS = ["shortable_skip", "open", "flip", "scale"]
REPLAYED_DAYS_SCHEMA = """
    account_id bigint, et_date date, cash double, gross_value double, equity double,
    fills array<struct<symbol: string, transition: string, qty: bigint, price: double>>
"""


def account_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each valid account's cash, exposure and equity after every session of the lookback.

    Accounts start flat with the starting capital and use their current settings and asset flags.
    An order fills in full at the day's close, or expires if the day has no bar. Fees, interest and
    cash limits are not modeled. Writes ``replay_days`` and ``replay_fills`` (signed quantities),
    both partitioned by ``as_of``, so a rerun overwrites only its own date partition.
    """
    output_dir = output_dir or new_output_dir(spark, "account_replay")
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    assets = spark.read.schema(ASSETS_SCHEMA).parquet(f"{data_dir}/assets.parquet")
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )

    start = settings.lookback_start(as_of)
    lookback_sessions = sessions.filter(
        (F.col("et_date") >= start) & (F.col("et_date") < as_of)
    )
    days = sorted(
        {row.et_date for row in lookback_sessions.select("et_date").collect()}
    )
    bars = load_bars(
        spark, data_dir, settings.signal_start(start), as_of, symbols=universe
    )
    holdings = resolve_account_holdings(accounts, universe, weights)
    replayed = replay_holdings(holdings, assets, bars, days, settings).checkpoint()

    fills = replayed.select("account_id", "et_date", F.inline("fills"))
    fills.write.mode("overwrite").parquet(f"{output_dir}/replay_fills/as_of={as_of}")
    n_fills = F.size("fills").cast("long").alias("n_fills")
    balances = replayed.select(
        "account_id", "et_date", n_fills, "cash", "gross_value", "equity"
    )
    balances.write.mode("overwrite").parquet(f"{output_dir}/replay_days/as_of={as_of}")
    return spark.read.schema(balances.schema).parquet(
        f"{output_dir}/replay_days/as_of={as_of}"
    )


def replay_holdings(
    holdings: DataFrame,
    assets: DataFrame,
    bars: DataFrame,
    days: list[date],
    settings: Settings,
    holdings_per_group: int = HOLDINGS_PER_GROUP,
) -> DataFrame:
    """Simulate trading and return one row per account and day with its balances and ``fills``.

    ``days`` must be in ascending order. ``bars`` must be cleaned and go back to
    ``settings.signal_start`` of the first day.
    """
    spark = holdings.sparkSession
    ensure_checkpoint_dir(spark)
    if not days:
        return spark.createDataFrame([], REPLAYED_DAYS_SCHEMA)

    asset_flags = assets.fillna(False, ["tradable", "shortable", "easy_to_borrow"])
    is_traded = F.col("tradable") & (F.col("weight") > 0)
    can_short = F.col("shortable") & F.col("easy_to_borrow") & ~F.col("long_only")
    # Untradable holdings keep their row with a zero weight and are excluded from the price join.
    holdings = (
        salted_join(
            holdings.checkpoint(), asset_flags, ["symbol"], "account_id", how="left"
        )
        .select(
            "account_id",
            "symbol",
            F.when(is_traded, F.col("weight")).otherwise(0.0).alias("weight"),
            F.coalesce(can_short, F.lit(False)).alias("can_short"),
        )
        .checkpoint()
    )
    n_cores = spark.sparkContext.defaultParallelism
    n_groups = max(holdings.count() // holdings_per_group + 1, n_cores)
    holdings = holdings.withColumn(
        "group", F.pmod(F.xxhash64("account_id"), F.lit(n_groups))
    )
    symbols = holdings.filter(F.col("weight") > 0).select("group", "symbol").distinct()
    quotes = _group_quotes_by_period(bars, days, settings)
    prices = salted_join(
        symbols, quotes, ["symbol"], "group", rows_per_slice=HOLDERS_PER_SLICE
    )

    def replay_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, periods in groupby(_iter_periods(batches), itemgetter(0)):
            state = _PortfolioState(next(periods)[2], settings)
            next_period = next(periods, None)
            for period, start in enumerate(range(0, len(days), DAYS_PER_PERIOD)):
                has_quotes = next_period is not None and next_period[1] == period
                market_data = state.market(next_period[2] if has_quotes else None)
                next_period = next(periods, None) if has_quotes else next_period
                day_batches = map(
                    state.trade, days[start : start + DAYS_PER_PERIOD], *market_data
                )
                yield pa.concat_batches(list(day_batches))

    return (
        holdings.withColumn("period", F.lit(HOLDINGS_PERIOD))
        .unionByName(prices, allowMissingColumns=True)
        .repartition(n_groups, "group")
        .sortWithinPartitions("group", "period")
        .mapInArrow(replay_groups, REPLAYED_DAYS_SCHEMA)
    )


def _group_quotes_by_period(
    bars: DataFrame, days: list[date], settings: Settings
) -> DataFrame:
    """Aggregate signals, closes and new mark prices into day-to-value maps per symbol and period.

    A bar dated between two sessions fills no orders, but sets the next session's mark price unless
    that session has its own close. These rows are replicated to every group that holds the symbol,
    so the maps are kept sparse by omitting days without a value.
    """
    dates = [days[0] + timedelta(days=n) for n in range((days[-1] - days[0]).days + 1)]
    day_indices = [bisect_left(days, day) for day in dates]
    calendar = {
        "et_date": dates,
        "number": day_indices,
        "session": [days[i] for i in day_indices],
    }
    calendar = F.broadcast(bars.sparkSession.createDataFrame(pa.table(calendar)))
    signals_and_bars = (
        closed_bar_signals(bars, days[0], days[-1], settings, keep_bars=True)
        .withColumn("et_date", F.coalesce("as_of", "prev_date"))
        .join(calendar, "et_date")
    )

    # Rows with an as_of date are signals for that day; rows with a null as_of are bars.
    session = F.col("session")
    next_date = F.col("next_date")
    price = F.col("prev_close")
    is_signal = F.col("as_of") == session
    is_mark = F.col("as_of").isNull() & (next_date.isNull() | (next_date > session))
    period = F.floor(F.col("number") / DAYS_PER_PERIOD).cast("int").alias("period")
    day_offset = (F.col("number") % DAYS_PER_PERIOD).cast("byte")

    def collect_by_day(condition: Column, value: Column) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(condition, F.struct(day_offset, value)))
        )

    quotes = signals_and_bars.filter(is_signal | is_mark)
    return quotes.groupBy("symbol", period).agg(
        collect_by_day(is_signal, F.col("signal").cast("byte")).alias("signal"),
        collect_by_day(is_signal, price).alias("prev_close"),
        collect_by_day(is_mark & (F.col("et_date") == session), price).alias("close"),
        collect_by_day(is_mark, price).alias("mark"),
    )


def _iter_periods(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield ``(group, period, rows)`` tuples from batches sorted by group and period."""

    def split_batches_by_key() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack([batch["group"], batch["period"]])
            boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start]), batch[start:end]

    for key, chunks in groupby(split_batches_by_key(), itemgetter(0)):
        yield *key, pa.Table.from_batches([chunk for _, chunk in chunks])


class _PortfolioState:
    """Replay state for one group: cash per account, and position and mark price per holding."""

    QUOTED = ["signal", "prev_close", "close", "mark"]

    def __init__(self, holdings: pa.Table, settings: Settings) -> None:
        # Sort so that per-account sums are deterministic regardless of input row order.
        holdings = holdings.sort_by(
            [("account_id", "ascending"), ("symbol", "ascending")]
        )
        self.account_ids, self.owners = np.unique(
            holdings["account_id"], return_inverse=True
        )
        self.symbols = holdings["symbol"].combine_chunks()
        self.weights = holdings["weight"].to_numpy()
        self.can_short = holdings["can_short"].to_numpy()
        self.fraction = settings.position_fraction
        self.cash = np.full(len(self.account_ids), settings.starting_capital)
        self.equity = self.cash.copy()
        self.shares = np.zeros(len(holdings))
        self.marks = np.zeros(len(holdings))

    def market(self, prices: pa.Table | None) -> np.ndarray:
        """Return a period's quotes indexed by ``QUOTED`` field, day and holding; NaN if missing."""
        n_symbols = len(prices) if prices else 0
        values = np.full((len(self.QUOTED), DAYS_PER_PERIOD, n_symbols + 1), np.nan)
        if not prices:
            return values[:, :, np.zeros(len(self.symbols), int)]
        for matrix, name in zip(values, self.QUOTED):
            maps = prices[name].combine_chunks()
            offsets = maps.offsets.to_numpy()
            day_indices, map_values = maps.values[offsets[0] : offsets[-1]].flatten()
            column_indices = np.repeat(np.arange(n_symbols), np.diff(offsets))
            matrix[day_indices.to_numpy(), column_indices] = map_values.to_numpy()
        symbol_indices = pc.index_in(self.symbols, prices["symbol"].combine_chunks())
        return values[:, :, pc.fill_null(symbol_indices, n_symbols).to_numpy()]

    def trade(
        self,
        day: date,
        signal: np.ndarray,
        prev_close: np.ndarray,
        close: np.ndarray,
        mark: np.ndarray,
    ) -> pa.RecordBatch:
        """Size and fill one day's orders, then mark positions to market.

        Mirrors the logic of ``size_targets`` and ``plan_position_transitions``.
        """
        equity = self.equity[self.owners]
        current_qty = self.shares
        with np.errstate(over="ignore", invalid="ignore"):
            size = np.floor(equity * self.fraction * self.weights / prev_close)
            target_qty = signal * np.clip(size, 0, MAX_SHARES)
            skip_short = (signal < 0) & ~self.can_short
            is_flip = target_qty * current_qty < 0
            order_qty = np.where(skip_short | is_flip, 0, target_qty) - current_qty
            can_fill = np.isfinite(equity) & ~np.isnan(signal) & ~np.isnan(close)
            fill_idx = np.flatnonzero(can_fill & (order_qty != 0))
            transitions = np.select(
                [skip_short, current_qty == 0, is_flip], [0, 1, 2], 3
            )[fill_idx]

            n_accounts = len(self.cash)
            account_idx = self.owners[fill_idx]
            self.cash = self.cash - np.bincount(
                account_idx, (order_qty * close)[fill_idx], n_accounts
            )
            self.shares[fill_idx] += order_qty[fill_idx]
            self.marks = np.where(np.isnan(mark), self.marks, mark)
            notionals = self.shares * self.marks
            self.equity = np.round(
                self.cash + np.bincount(self.owners, notionals, n_accounts), 4
            )

        fill_columns = {
            "symbol": self.symbols.take(fill_idx),
            "transition": pa.array(TRANSITIONS).take(transitions),
            "qty": order_qty[fill_idx].astype(np.int64),
            "price": close[fill_idx],
        }
        offsets = np.searchsorted(account_idx, np.arange(n_accounts + 1))
        columns = {
            "account_id": self.account_ids,
            "et_date": pa.repeat(day, n_accounts),
            "cash": self.cash,
            "gross_value": np.bincount(self.owners, np.abs(notionals), n_accounts),
            "equity": self.equity,
            "fills": pa.ListArray.from_arrays(
                offsets, pa.record_batch(fill_columns).to_struct_array()
            ),
        }
        return pa.record_batch(columns)
