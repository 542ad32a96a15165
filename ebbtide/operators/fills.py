"""Positions, cost basis, PnL and execution quality derived from the order history.

Fills can be heavily skewed toward a single account and symbol, so no job here processes a
position's full history in one task. Running values are computed in two stages, within each minute
and then across the per-minute totals, and the results are combined.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite, to_market_date
from ebbtide.functions.skew import salted_join
from ebbtide.operators.rebalance import closed_bar_signals
from ebbtide.settings import AS_OF, Settings
from ebbtide.sources.bars import BAR_KEY, load_bars
from ebbtide.sources.broker import load_orders, parse_positions
from ebbtide.sources.schemas import (
    BROKER_POSITIONS_SCHEMA,
    MARKET_SESSIONS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    UNIVERSE_SCHEMA,
)
from ebbtide.sources.storage import ensure_checkpoint_dir

POSITION_KEY = ["account_id", "symbol"]
POSITION_MINUTE_KEY = [*POSITION_KEY, "minute"]
FILL_ORDER = ["fill_time", "id"]


def extract_fills(orders: DataFrame) -> DataFrame:
    """Return one row per order with filled shares, in any status: expired orders can have fills."""
    filled_qty = F.col("filled_qty")
    return orders.filter((filled_qty > 0) & F.col("side").isin("buy", "sell")).select(
        "id",
        *POSITION_KEY,
        F.coalesce("filled_at", "created_at").alias("fill_time"),
        F.when(F.col("side") == "buy", filled_qty)
        .otherwise(-filled_qty)
        .alias("signed_qty"),
        F.col("filled_avg_price").alias("price"),
    )


def with_running_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    keys: list[str] = POSITION_KEY,
    order_by: list[str] = FILL_ORDER,
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value_col`` per key, including the current row.

    The defaults sum over each position's fills. The first ``order_by`` column must be a timestamp.
    The input is checkpointed because it is read twice, for the subtotals and for the final join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.withColumn("minute", F.floor(F.unix_seconds(order_by[0]) / 60)).checkpoint()

    prior_minutes_window = (
        Window.partitionBy(*keys)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_totals = (
        df.groupBy(*keys, "minute")
        .agg(F.sum(value_col).alias("subtotal"))
        .select(
            *keys,
            "minute",
            F.sum("subtotal").over(prior_minutes_window).alias("opening"),
        )
        .fillna({"opening": 0})
    )

    intra_minute_window = (
        Window.partitionBy(*keys, "minute")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(opening_totals, [*keys, "minute"])
        .withColumn(
            output_col, F.col("opening") + F.sum(value_col).over(intra_minute_window)
        )
        .drop("opening")
    )


def position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each account's position in each symbol after every recorded fill."""
    orders = load_orders(spark, data_dir)
    ledger = with_running_sum(extract_fills(orders), "signed_qty", "position_qty")
    return ledger.select("id", *POSITION_KEY, "fill_time", "signed_qty", "position_qty")


def position_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile broker-reported positions against positions aggregated from fills."""
    orders = load_orders(spark, data_dir)
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )

    ledger = (
        extract_fills(orders)
        .groupBy(*POSITION_KEY)
        .agg(F.sum("signed_qty").alias("ledger_qty"))
    )
    broker = parse_positions(positions).select(
        *POSITION_KEY, F.col("signed_qty").alias("broker_qty")
    )
    verdict = (
        F.when(F.col("difference") == 0, "match")
        .when(F.col("ledger_qty").isNull(), "no_fills")
        .when(F.col("broker_qty").isNull(), "not_at_broker")
        .otherwise("mismatch")
    )
    return (
        ledger.join(broker, POSITION_KEY, "full")
        .withColumn(
            "difference", F.zeroifnull("broker_qty") - F.zeroifnull("ledger_qty")
        )
        .withColumn("verdict", verdict)
        .fillna({"ledger_qty": 0, "broker_qty": 0})
    )


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cash change between consecutive snapshots against the fills in that period.

    Any ``unexplained`` amount is a transfer, a fee or a missing fill, and distorts reported PnL.
    A period is a ``match`` if it reconciles within one cent, or ``unpriced`` if a fill has no price.
    Fills sort before snapshots with the same timestamp. Snapshots without a cash value are skipped.
    """
    ensure_checkpoint_dir(spark)
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    balances = snapshots.filter(is_finite("account.cash")).select(
        "account_id",
        F.col("taken_at").alias("at"),
        F.struct("taken_at", "seq", "account.cash").alias("balance"),
    )
    trades = extract_fills(load_orders(spark, data_dir)).select(
        "account_id",
        F.col("fill_time").alias("at"),
        F.when(F.col("price") > 0, -F.col("signed_qty") * F.col("price")).alias(
            "proceeds"
        ),
    )
    events = (
        balances.unionByName(trades, allowMissingColumns=True)
        .withColumn("minute", F.floor(F.unix_seconds("at") / 60))
        .checkpoint()
    )

    # Group by the previous snapshot, which a period's fills and its closing snapshot all share.
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_minutes_window = preceding_frame.partitionBy("account_id").orderBy("minute")
    prior_events_window = preceding_frame.partitionBy("account_id", "minute").orderBy(
        "at", "balance.seq"
    )
    opening_balances = (
        events.groupBy("account_id", "minute")
        .agg(F.max("balance").alias("balance"))
        .select(
            "account_id",
            "minute",
            F.max("balance").over(prior_minutes_window).alias("opening"),
        )
    )
    is_fill = F.col("balance").isNull()
    periods = (
        events.join(opening_balances, ["account_id", "minute"])
        .withColumn(
            "previous",
            F.coalesce(F.max("balance").over(prior_events_window), "opening"),
        )
        .filter(F.col("previous").isNotNull())
        .groupBy("account_id", "previous")
        .agg(
            F.max("balance").alias("closing"),
            F.count_if(is_fill).alias("n_fills"),
            F.count_if(is_fill & F.col("proceeds").isNull()).alias("n_unpriced"),
            F.coalesce(F.sum("proceeds"), F.lit(0.0)).alias("trade_cash"),
        )
        .filter(F.col("closing").isNotNull())
        .select(
            "closing.seq",
            "account_id",
            "closing.taken_at",
            (F.col("closing.cash") - F.col("previous.cash")).alias("cash_change"),
            "n_fills",
            "n_unpriced",
            "trade_cash",
        )
        .withColumn("unexplained", F.col("cash_change") - F.col("trade_cash"))
    )

    verdict = (
        F.when(F.col("n_unpriced") > 0, "unpriced")
        .when(F.round(F.abs("unexplained"), 6) <= 0.01, "match")
        .otherwise("mismatch")
    )
    return with_running_sum(
        periods,
        "unexplained",
        "unexplained_so_far",
        ["account_id"],
        ["taken_at", "seq"],
    ).select(*periods.columns, "unexplained_so_far", verdict.alias("verdict"))


def _affine_prefix_scan(
    transforms: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Compute an exclusive prefix scan of the affine transforms ``x -> keep * x + add`` per key.

    ``keep_before`` and ``add_before`` hold the composition of all preceding transforms. No window
    function expresses this recurrence, so sorted partitions are scanned in vectorized batches.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, offset = np.ones(1), np.zeros(1)
        for batch in batches:
            # Element 0 carries state from the previous batch, so element i is the prefix for row i.
            scale = np.append(scale[-1], batch["keep"])
            offset = np.append(offset[-1], batch["add"])
            is_group_start = np.append(batch["is_first"], False)
            scale[is_group_start], offset[is_group_start] = 1.0, 0.0
            indices = np.arange(len(scale))
            n_preceding = indices - np.maximum.accumulate(indices * is_group_start)

            # Hillis-Steele scan: each pass doubles the number of transforms composed per element.
            stride = 1
            while len(rows := np.flatnonzero(n_preceding >= stride)):
                offset[rows] += scale[rows] * offset[rows - stride]
                scale[rows] *= scale[rows - stride]
                stride *= 2
            batch = batch.append_column("keep_before", pa.array(scale[:-1]))
            yield batch.append_column("add_before", pa.array(offset[:-1]))

    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    sorted_df = transforms.withColumn("is_first", is_first).sortWithinPartitions(
        *keys, *order_by
    )
    schema = f"{sorted_df.schema.toDDL()}, keep_before double, add_before double"
    return sorted_df.mapInArrow(scan_batches, schema).drop("is_first")


def average_cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position's average entry price and the realized PnL for every priced fill.

    Increasing a position updates its weighted average entry price. Reducing it realizes PnL and
    leaves the entry price unchanged. A reversal opens the opposite side at the fill price.
    """
    ensure_checkpoint_dir(spark)
    orders = load_orders(spark, data_dir)

    price = F.col("price")
    signed_qty = F.col("signed_qty")
    position = F.col("position_qty")
    prev_position = position - signed_qty
    is_opening = (prev_position == 0) | (F.signum(prev_position) == -F.signum(position))
    is_increase = F.signum(prev_position) == F.signum(signed_qty)

    # Each fill is an affine transform of the entry price, with weights that depend only on
    # quantities. These transforms are composed first within each minute and then across minutes.
    scale, offset = F.col("keep"), F.col("add")
    fill_weight = (
        F.when(is_opening, 1.0).when(is_increase, signed_qty / position).otherwise(0.0)
    )
    priced_fills = extract_fills(orders).filter(price > 0)
    ledger = with_running_sum(priced_fills, "signed_qty", "position_qty")
    transforms = ledger.withColumns(
        {"keep": 1 - fill_weight, "add": fill_weight * price}
    )
    transforms = _affine_prefix_scan(
        transforms, POSITION_MINUTE_KEY, FILL_ORDER
    ).checkpoint()

    fill_sort_key = F.struct(*FILL_ORDER)
    minute_transforms = transforms.groupBy(*POSITION_MINUTE_KEY).agg(
        F.max_by(scale * F.col("keep_before"), fill_sort_key).alias("keep"),
        F.max_by(scale * F.col("add_before") + offset, fill_sort_key).alias("add"),
    )
    opening_prices = _affine_prefix_scan(
        minute_transforms, POSITION_KEY, ["minute"]
    ).select(*POSITION_MINUTE_KEY, F.col("add_before").alias("opening_price"))

    prev_avg_cost = F.col("keep_before") * F.col("opening_price") + F.col("add_before")
    closed_qty = F.when(is_increase, 0).otherwise(
        F.least(F.abs(prev_position), F.abs(signed_qty))
    )
    return transforms.join(opening_prices, POSITION_MINUTE_KEY).select(
        "id",
        *POSITION_KEY,
        position,
        F.when(position != 0, scale * prev_avg_cost + offset).alias("avg_entry_price"),
        (F.signum(prev_position) * closed_qty * (price - prev_avg_cost) + 0.0).alias(
            "realized_pnl"
        ),
    )


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each position's fills into flat-to-flat round trips and compute their PnL.

    These are actual trades, whereas the report counts each day as a trade. A reversal closes one
    round trip and opens the next. Open round trips have a null ``closed_at`` and ``pnl``. Fills
    without a price are excluded.
    """
    orders = load_orders(spark, data_dir)

    price = F.col("price")
    signed_qty = F.col("signed_qty")
    position = F.col("position_qty")
    prev_position = position - signed_qty
    crosses_zero = F.signum(prev_position) * F.signum(position) < 0
    ledger = with_running_sum(
        extract_fills(orders).filter(price > 0), "signed_qty", "position_qty"
    )
    ledger = ledger.withColumn(
        "starts_trip", ((prev_position == 0) | crosses_zero).cast("int")
    )
    trip_fills = with_running_sum(ledger, "starts_trip", "trip_no")

    current_leg = F.struct(
        "trip_no",
        F.when(crosses_zero, position).otherwise(signed_qty).alias("shares"),
        position.alias("held_after"),
    )
    closing_leg = F.struct(
        (F.col("trip_no") - 1).alias("trip_no"),
        (-prev_position).alias("shares"),
        F.lit(0).alias("held_after"),
    )
    legs = F.when(crosses_zero, F.array(closing_leg, current_leg)).otherwise(
        F.array(current_leg)
    )

    closed_at = F.max(F.when(F.col("held_after") == 0, F.col("fill_time")))
    return (
        trip_fills.select(*POSITION_KEY, "fill_time", price, F.inline(legs))
        .groupBy(*POSITION_KEY, "trip_no")
        .agg(
            F.when(F.max("held_after") > 0, "long").otherwise("short").alias("side"),
            F.min("fill_time").alias("opened_at"),
            closed_at.alias("closed_at"),
            F.count("*").alias("n_fills"),
            F.max(F.abs("held_after")).alias("peak_qty"),
            F.when(closed_at.isNotNull(), F.sum(-F.col("shares") * price)).alias("pnl"),
        )
    )


def _daily_positions_and_marks(
    spark: SparkSession,
    data_dir: str,
    orders: DataFrame,
    sessions: DataFrame,
    as_of: date,
) -> tuple[DataFrame, DataFrame, date]:
    """Return the positions held or traded per session, their marks, and the first fill date.

    Only priced fills are included. A mark is the symbol's latest close, with no staleness limit.
    """
    ensure_checkpoint_dir(spark)

    # Positions and closes are each valid over a date range. Explode both to one row per day so
    # they can be equi-joined on symbol and date.
    first_day = F.col("first_day")
    position = F.col("position_qty")
    last_day = F.date_sub(F.coalesce("next_change", F.lit(as_of)), 1)

    position_window = Window.partitionBy(*POSITION_KEY).orderBy(first_day)
    days_held = F.sequence(
        first_day, F.when(position == 0, first_day).otherwise(last_day)
    )
    daily_trades = (
        extract_fills(orders)
        .withColumn("first_day", to_market_date("fill_time"))
        .filter((F.col("price") > 0) & (first_day < as_of))
        .groupBy(*POSITION_KEY, "first_day")
        .agg(
            F.sum("signed_qty").alias("traded"),
            F.sum(F.col("signed_qty") * F.col("price")).alias("spent"),
        )
        .checkpoint()
    )
    positions = (
        daily_trades.withColumns(
            {
                "position_qty": F.sum("traded").over(position_window),
                "cost": F.sum("spent").over(position_window),
                "next_change": F.lead(first_day).over(position_window),
            }
        )
        .select(*POSITION_KEY, position, "cost", F.explode(days_held).alias("et_date"))
        .join(F.broadcast(sessions), "et_date", "left_semi")
    )

    # Only traded symbols need marks. Of the bars before the first fill, only the latest is needed.
    first_fill_day = daily_trades.agg(F.min(first_day)).first()[0] or as_of
    traded_symbols = daily_trades.select("symbol").distinct()
    symbol_window = Window.partitionBy("symbol").orderBy("et_date")
    marks = (
        load_bars(spark, data_dir, end=first_fill_day, latest_only=True)
        .unionByName(load_bars(spark, data_dir, first_fill_day, as_of))
        .join(traded_symbols, "symbol", "left_semi")
        .withColumn("next_change", F.lead("et_date").over(symbol_window))
        .withColumn("first_day", F.greatest("et_date", F.lit(first_fill_day)))
        .filter(first_day <= last_day)
        .select(
            "symbol",
            F.explode(F.sequence(first_day, last_day)).alias("et_date"),
            F.col("close").alias("mark"),
        )
    )
    return positions, marks, first_fill_day


def mark_to_market_pnl(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute cumulative realized and unrealized PnL per active position and session before ``as_of``.

    Positions are marked at the latest close, with no staleness limit. Unpriced fills are excluded.
    """
    orders = load_orders(spark, data_dir)
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )
    positions, marks, _ = _daily_positions_and_marks(
        spark, data_dir, orders, sessions, as_of
    )

    position = F.col("position_qty")
    market_value = F.when(position == 0, 0.0).otherwise(position * F.col("mark"))
    return positions.join(marks, ["symbol", "et_date"], "left").select(
        *POSITION_KEY,
        "et_date",
        position,
        "mark",
        (market_value - F.col("cost")).alias("total_pnl"),
    )


def wrong_side_positions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Find streaks of sessions on which a position in the account's universe opposed its signal.

    The daily run closes such positions, so a streak means the closing order was missing or not
    fully filled. ``n_tried`` counts the sessions on which the run submitted an order. ``pnl`` sums
    the position's PnL from each of the streak's closes to the next, using only closes before
    ``as_of``. A streak is ``ongoing`` if it includes the last session before ``as_of``.
    """
    ensure_checkpoint_dir(spark)
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )
    is_rebalance = F.col("client_order_id").startswith(f"{settings.order_key_prefix}-")
    columns = [
        "id",
        *POSITION_KEY,
        "side",
        "created_at",
        "filled_at",
        "filled_qty",
        "filled_avg_price",
    ]
    orders = (
        load_orders(spark, data_dir)
        .select(*columns, is_rebalance.alias("tried"))
        .checkpoint()
    )
    positions, marks, start = _daily_positions_and_marks(
        spark, data_dir, orders, sessions, as_of
    )

    # Marks have no gaps after a symbol's first, so the descending row number is the session's age.
    latest_first_window = Window.partitionBy("symbol").orderBy(F.desc("et_date"))
    bars = load_bars(
        spark, data_dir, settings.signal_start(start), as_of, symbols=universe
    )
    signals = closed_bar_signals(bars, start, as_of, settings)
    market_data = (
        marks.join(F.broadcast(sessions), "et_date", "left_semi")
        .withColumn("age", F.row_number().over(latest_first_window))
        .withColumn(
            "move",
            F.zeroifnull(F.lag("mark").over(latest_first_window) - F.col("mark")),
        )
        .join(
            signals.select("symbol", F.col("as_of").alias("et_date"), "signal"), BAR_KEY
        )
    )
    rebalance_attempts = (
        orders.filter(F.col("tried"))
        .select(*POSITION_KEY, to_market_date("created_at").alias("et_date"), "tried")
        .distinct()
    )

    position = F.col("position_qty")
    account_symbols = universe.distinct()
    streak_id = F.col("age") - F.row_number().over(
        Window.partitionBy(*POSITION_KEY).orderBy("age")
    )
    return (
        positions.join(account_symbols, POSITION_KEY, "left_semi")
        .join(market_data, BAR_KEY)
        .filter(F.signum(position) == -F.col("signal"))
        .join(rebalance_attempts, [*POSITION_KEY, "et_date"], "left")
        .withColumn("spell", streak_id)
        .groupBy(*POSITION_KEY, "spell")
        .agg(
            F.min("et_date").alias("first_date"),
            F.max("et_date").alias("last_date"),
            F.count("*").alias("n_sessions"),
            F.max(F.abs(position)).alias("max_qty"),
            F.count("tried").alias("n_tried"),
            F.sum(position * F.col("move")).alias("pnl"),
            (F.min("age") == 1).alias("ongoing"),
        )
        .drop("spell")
    )


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate and slippage of closing auction orders per symbol and month.

    The backtest assumes complete fills at exactly the close. Slippage is in basis points, weighted
    by notional value, and positive when it is a cost.
    """
    ensure_checkpoint_dir(spark)
    orders = load_orders(spark, data_dir)

    qty = F.col("qty")
    filled_qty = F.col("filled_qty")
    close = F.col("close")
    auction_orders = orders.filter(
        (F.col("time_in_force") == "cls")
        & F.col("status").isin("filled", "expired")
        & F.col("side").isin("buy", "sell")
        & (qty > 0)
    )
    columns = ["id", "symbol", "side", "qty", "filled_qty", "filled_avg_price"]
    dated_orders = auction_orders.select(
        *columns, to_market_date("created_at").alias("et_date")
    ).checkpoint()
    first_order_day = dated_orders.agg(F.min("et_date")).first()[0]
    closes = load_bars(spark, data_dir, first_order_day).select(
        "symbol", "et_date", "close"
    )

    price = F.col("filled_avg_price")
    notional = F.when((filled_qty > 0) & (price > 0), filled_qty * close)
    slippage = (price / close - 1) * F.when(F.col("side") == "buy", 10_000).otherwise(
        -10_000
    )
    return (
        salted_join(
            dated_orders, closes, ["symbol", "et_date"], spread_by="id", how="left"
        )
        .groupBy("symbol", F.trunc("et_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if((filled_qty > 0) & (filled_qty < qty)).alias("n_partial"),
            (F.sum(filled_qty) / F.sum(qty)).alias("fill_rate"),
            F.count(notional).alias("n_priced"),
            (F.sum(slippage * notional) / F.sum(notional)).alias("slippage_bps"),
        )
    )


def distinct_traders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts trading each symbol, monthly and ``all`` time, to detect crowding.

    Accounts are counted with HyperLogLog sketches, whose standard error here is under 1%.
    """
    orders = load_orders(spark, data_dir)

    month = F.date_format(to_market_date("fill_time"), "yyyy-MM")
    return (
        extract_fills(orders)
        .withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("symbol", "period")
        .agg(
            F.count("*").alias("n_fills"),
            F.hll_sketch_estimate(F.hll_sketch_agg("account_id", 14)).alias(
                "n_accounts"
            ),
        )
    )
