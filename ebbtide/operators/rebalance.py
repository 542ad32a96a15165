"""Daily rebalancing: compute the signal, target size, transition and order for each holding.

The steps are ``closed_bar_signals``, ``size_targets``, ``plan_position_transitions`` and
``apply_pre_trade_checks``. A symbol that cannot be traded keeps its row with a skip reason, so it
never affects other symbols. This module writes no output and makes no broker calls.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import (
    DASH,
    is_finite,
    to_market_date,
    format_display_number,
)
from ebbtide.functions.skew import salted_join, with_group_totals
from ebbtide.operators.portfolio import HOLDING_KEY, resolve_account_holdings
from ebbtide.settings import AS_OF, MARKET_ZONE, RUN_TIME, Settings, get_trading_date
from ebbtide.sources.bars import load_bars
from ebbtide.sources.broker import load_orders, parse_positions
from ebbtide.sources.order_store import FINAL_STATUSES
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    ASSETS_SCHEMA,
    BROKER_ORDERS_SCHEMA,
    BROKER_POSITIONS_SCHEMA,
    RUN_REQUESTS_SCHEMA,
    UNIVERSE_SCHEMA,
    WEIGHTS_SCHEMA,
)
from ebbtide.sources.storage import ensure_checkpoint_dir


def closed_bar_signals(
    bars: DataFrame,
    start_date: date,
    end_date: date,
    settings: Settings,
    keep_bars: bool = False,
) -> DataFrame:
    """Return each symbol's signal and last two closes for every ``as_of`` date in a range.

    Only bars dated before ``as_of`` count as closed, and both must be within
    ``settings.max_bar_age_days``. A symbol has no row for dates without two such bars. Each bar is
    exploded into the few dates on which it is the latest, which turns the as-of lookup into an
    equi-join on symbol and date. ``bars`` must be cleaned and include history from
    ``settings.signal_start(start_date)``.

    ``keep_bars`` avoids a second pass when the caller also needs the bars. It emits one extra row
    per bar, with a null ``as_of`` and the bar's values in ``prev_date`` and ``prev_close``. It also
    adds a ``next_date`` column with the date of the following bar.
    """
    max_age_days = settings.max_bar_age_days
    symbol_window = Window.partitionBy("symbol").orderBy("et_date")
    bar_pairs = bars.select(
        "symbol",
        F.lag("et_date").over(symbol_window).alias("prev_prev_date"),
        F.col("et_date").alias("prev_date"),
        F.lag("close").over(symbol_window).alias("prev_prev_close"),
        F.col("close").alias("prev_close"),
        F.lead("et_date").over(symbol_window).alias("next_date"),
    )
    valid_from = F.greatest(F.date_add("prev_date", 1), F.lit(start_date))
    valid_to = F.least(
        "next_date", F.date_add("prev_prev_date", max_age_days), F.lit(end_date)
    )
    has_valid_range = F.col("prev_prev_date").isNotNull() & (valid_from <= valid_to)
    as_of_dates = F.when(has_valid_range, F.sequence(valid_from, valid_to)).otherwise(
        F.array()
    )
    return bar_pairs.select(
        "symbol",
        F.explode(
            F.array_append(as_of_dates, None) if keep_bars else as_of_dates
        ).alias("as_of"),
        "prev_prev_date",
        "prev_date",
        "prev_prev_close",
        "prev_close",
        F.log(F.col("prev_close") / F.col("prev_prev_close")).alias("lag_return"),
        F.when(F.col("prev_close") > F.col("prev_prev_close"), -1)
        .otherwise(1)
        .alias("signal"),
        *(["next_date"] if keep_bars else []),
    )


def size_targets(
    holdings: DataFrame,
    assets: DataFrame,
    bars: DataFrame,
    as_of_dates: list[date],
    settings: Settings,
) -> DataFrame:
    """Validate each holding and compute its target size in whole shares on its ``as_of`` date.

    Each ``as_of`` must be in ``as_of_dates``. ``status`` is ``ok`` or a skip reason:
    ``no_allocation``, ``not_tradable`` or ``error``, with the cause in the ``error`` column.
    Skipped holdings have a null signal and size. ``holdings`` is read several times, so it should
    be checkpointed.
    """
    signals = closed_bar_signals(bars, min(as_of_dates), max(as_of_dates), settings)
    market_data = (
        holdings.select("symbol", "as_of")
        .distinct()
        .join(
            assets.fillna(False, ["tradable", "shortable", "easy_to_borrow"]), "symbol"
        )
        .join(signals, ["symbol", "as_of"], "left")
    )
    enriched = salted_join(
        holdings, market_data, ["symbol", "as_of"], "account_id", how="left"
    )

    reason = (
        F.when(F.col("weight") == 0, "no_allocation")
        .when(F.col("tradable").isNull(), "unknown_asset")
        .when(~F.col("tradable"), "not_tradable")
        .when(F.col("signal").isNull(), "too_few_bars")
        .when(~is_finite("equity"), "unknown_equity")
        .otherwise("ok")
    )
    is_error = reason.isin("unknown_asset", "too_few_bars", "unknown_equity")
    target_notional = F.col("equity") * settings.position_fraction * F.col("weight")
    sizing_cols = {
        "prev_close": F.col("prev_close"),
        "signal": F.col("signal"),
        "target_abs_qty": F.greatest(
            F.floor(target_notional / F.col("prev_close")), F.lit(0)
        ),
        "can_short": F.col("shortable") & F.col("easy_to_borrow") & ~F.col("long_only"),
    }
    return enriched.withColumns(
        {
            "status": F.when(is_error, "error").otherwise(reason),
            "error": F.when(is_error, reason),
        }
    ).withColumns(
        {
            name: F.when(F.col("status") == "ok", col)
            for name, col in sizing_cols.items()
        }
    )


def plan_position_transitions(
    targets: DataFrame, positions: DataFrame, settings: Settings
) -> DataFrame:
    """Classify each position's transition and derive at most one order to apply it.

    No order takes a position through zero, because the broker will not open the opposite side
    while a closing order is pending. A flip therefore only closes the position, which is
    re-evaluated the next day. On a short signal where shorting is not allowed, a long position is
    closed but an existing short is left unchanged.
    """
    status = F.col("status")
    transition = F.col("transition")
    action = F.col("action")
    current_qty = F.col("current_qty")
    target_qty = F.col("target_qty")
    delta = F.col("delta")
    desired_qty = F.col("signal") * F.col("target_abs_qty")
    is_flat_target = transition.isin("shortable_skip", "flip")
    current_positions = positions.select(*HOLDING_KEY, "signed_qty", "available_qty")

    decisions = (
        targets.join(current_positions, HOLDING_KEY, "left")
        .withColumn(
            "current_qty", F.when(status == "ok", F.coalesce("signed_qty", F.lit(0)))
        )
        .withColumn(
            "transition",
            F.when(status != "ok", status)
            .when((F.col("signal") == -1) & ~F.col("can_short"), "shortable_skip")
            .when(desired_qty == current_qty, "no_op")
            .when(current_qty == 0, "open")
            .when(F.signum(desired_qty) == -F.signum(current_qty), "flip")
            .otherwise("scale"),
        )
        .withColumn("target_qty", F.when(is_flat_target, 0).otherwise(desired_qty))
        .withColumn("delta", target_qty - current_qty)
        .withColumn(
            "action",
            F.when(transition.isin("open", "scale"), transition)
            .when(transition == "flip", "flip_close")
            .when(
                (transition == "shortable_skip") & (current_qty > 0),
                "shortable_skip_close",
            ),
        )
    )

    # client_order_id is an idempotency key: same-day reruns reuse it, so duplicates are detected.
    side = F.when(delta > 0, "buy").otherwise("sell")
    suffix = F.when(F.abs(target_qty) > F.abs(current_qty), "_to_open").otherwise(
        "_to_close"
    )
    key_parts = [
        F.lit(settings.order_key_prefix),
        F.col("as_of").cast("string"),
        "symbol",
        action,
    ]
    order_cols = {
        "side": side,
        "qty": F.abs(delta),
        "intent": F.concat(side, suffix),
        "client_order_id": F.concat_ws("-", *key_parts),
    }
    return decisions.withColumns(
        {name: F.when(action.isNotNull(), col) for name, col in order_cols.items()}
    )


def apply_pre_trade_checks(decisions: DataFrame, sent_orders: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with ``submit`` or the reason the order is blocked.

    An order that reduces a position is ``insufficient_qty`` if it exceeds the shares not reserved
    by other orders. An order is a ``duplicate`` if its account and ``client_order_id`` already
    appear in ``sent_orders``.
    """
    join_keys = ["account_id", "client_order_id"]
    used_keys = (
        sent_orders.select(*join_keys).distinct().withColumn("key_is_used", F.lit(True))
    )
    lacks_shares = F.col("intent").endswith("_to_close") & (
        F.col("qty") > F.col("available_qty")
    )
    outcome = (
        F.when(F.col("action").isNull(), None)
        .when(lacks_shares, "insufficient_qty")
        .when(F.col("key_is_used"), "duplicate")
        .otherwise("submit")
    )
    return (
        decisions.join(used_keys, join_keys, "left")
        .withColumn("outcome", outcome)
        .drop("key_is_used")
    )


def find_stale_orders(
    orders: DataFrame,
    holdings: DataFrame,
    assets: DataFrame,
    exclude_prefix: str | None,
) -> DataFrame:
    """Return stale open orders for the symbols each account is about to trade.

    Orders whose ``client_order_id`` starts with ``exclude_prefix`` are excluded. Without a prefix,
    every open order for those symbols is stale.
    """
    open_orders = orders.filter(~F.col("status").isin(FINAL_STATUSES))
    if exclude_prefix:
        order_key = F.col("client_order_id")
        open_orders = open_orders.filter(
            order_key.isNull() | ~order_key.startswith(exclude_prefix)
        )
    tradable_holdings = (
        holdings.filter(F.col("weight") > 0)
        .join(assets.filter(F.col("tradable")), "symbol", "left_semi")
        .select(*HOLDING_KEY)
    )
    return salted_join(
        open_orders, tradable_holdings, HOLDING_KEY, spread_by="id"
    ).select("id", *HOLDING_KEY, "created_at", "status", "client_order_id")


def build_run_records(
    decisions: DataFrame, run_time: datetime, dry_run: bool
) -> DataFrame:
    """Build one record per account run with its weights, decisions and decision inputs.

    Only errors mark a run as failed. Blocked orders do not, since a retry would not change them.
    """
    decision_struct = F.struct(
        "symbol",
        "weight",
        "transition",
        "error",
        "prev_prev_date",
        "prev_date",
        "prev_prev_close",
        "prev_close",
        "lag_return",
        "signal",
        "can_short",
        "target_abs_qty",
        "current_qty",
        "target_qty",
        "delta",
        F.when(
            F.col("action").isNotNull(),
            F.struct("side", "qty", "action", "intent", "client_order_id", "outcome"),
        ).alias("order"),
    )
    return (
        decisions.groupBy("account_id", F.col("as_of").alias("et_run_date"))
        .agg(
            F.lit(run_time).alias("et_run_time"),
            F.lit(dry_run).alias("dry_run"),
            F.bool_or(F.col("transition") == "error").alias("any_failure"),
            F.first("equity").alias("account_equity"),
            F.sort_array(F.collect_list(decision_struct)).alias("decisions"),
        )
        .withColumn(
            "weights", F.map_from_arrays("decisions.symbol", "decisions.weight")
        )
    )


def build_daily_plan(
    spark: SparkSession, data_dir: str, as_of: date, settings: Settings
) -> DataFrame:
    """Compute each holding's size, transition and order on ``as_of``. Shared by the jobs below."""
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    assets = spark.read.schema(ASSETS_SCHEMA).parquet(f"{data_dir}/assets.parquet")
    bars = load_bars(spark, data_dir, settings.signal_start(as_of), as_of)
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )

    ensure_checkpoint_dir(spark)
    holdings = resolve_account_holdings(accounts, universe, weights).checkpoint()
    holdings = holdings.withColumn("as_of", F.lit(as_of))
    targets = size_targets(holdings, assets, bars, [as_of], settings)
    return plan_position_transitions(targets, parse_positions(positions), settings)


def target_sizes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each holding's trading status, signal and target share quantity on ``as_of``."""
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    assets = spark.read.schema(ASSETS_SCHEMA).parquet(f"{data_dir}/assets.parquet")
    bars = load_bars(spark, data_dir, settings.signal_start(as_of), as_of)

    ensure_checkpoint_dir(spark)
    holdings = resolve_account_holdings(accounts, universe, weights).checkpoint()
    holdings = holdings.withColumn("as_of", F.lit(as_of))
    return size_targets(holdings, assets, bars, [as_of], settings).select(
        *HOLDING_KEY,
        "weight",
        "status",
        "prev_close",
        "signal",
        "target_abs_qty",
        "can_short",
    )


def rebalance_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Preview the planned position change for each account and symbol on ``as_of``."""
    return build_daily_plan(spark, data_dir, as_of, settings).select(
        *HOLDING_KEY,
        "weight",
        "signal",
        "transition",
        "current_qty",
        "target_qty",
        "delta",
    )


def intended_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the day's orders with their keys, flagging duplicates and insufficient shares."""
    raw_orders = spark.read.schema(BROKER_ORDERS_SCHEMA).parquet(
        f"{data_dir}/broker_orders.parquet"
    )
    sent_today = raw_orders.filter(
        F.col("client_order_id").startswith(settings.day_prefix(as_of))
    )
    orders = build_daily_plan(spark, data_dir, as_of, settings).filter(
        F.col("action").isNotNull()
    )
    return apply_pre_trade_checks(orders, sent_today).select(
        *HOLDING_KEY, "side", "qty", "action", "intent", "client_order_id", "outcome"
    )


def auction_participation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Aggregate planned closing auction orders by symbol across all accounts.

    Accounts follow the same signal, so their orders accumulate instead of offsetting. If the net
    quantity exceeds a small fraction of recent daily volume, it will move the closing price.
    """
    avg_volumes = (
        load_bars(spark, data_dir, settings.signal_start(as_of), as_of)
        .filter(is_finite("volume") & (F.col("volume") > 0))
        .groupBy("symbol")
        .agg(F.avg("volume").alias("avg_volume"))
    )

    is_buy, qty = F.col("side") == "buy", F.col("qty")
    return (
        intended_orders(spark, data_dir, as_of, settings)
        .filter(F.col("outcome") == "submit")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum(F.when(is_buy, qty).otherwise(0)).alias("buy_qty"),
            F.sum(F.when(is_buy, 0).otherwise(qty)).alias("sell_qty"),
        )
        .withColumn("net_qty", F.col("buy_qty") - F.col("sell_qty"))
        .join(avg_volumes, "symbol", "left")
        .withColumn("volume_pct", F.abs("net_qty") / F.col("avg_volume") * 100)
    )


def decision_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Format the day's decisions for each account's run summary, with dashes for skipped values."""
    signal = F.col("signal")
    weight_text = format_display_number(
        F.col("weight") * 100, 2, unit="%", settle_decimals=6
    )
    signal_text = (
        F.when(signal == 1, "LONG").when(signal == -1, "SHORT").otherwise(DASH)
    )
    position_text = F.format_string("%d → %d", "current_qty", "target_qty")
    order_text = F.format_string("%s %d", "side", "qty")
    return build_daily_plan(spark, data_dir, as_of, settings).select(
        *HOLDING_KEY,
        weight_text.alias("weight_text"),
        signal_text.alias("signal_text"),
        "transition",
        F.when(signal.isNotNull(), position_text)
        .otherwise(DASH)
        .alias("position_text"),
        F.when(F.col("action").isNotNull(), order_text)
        .otherwise(DASH)
        .alias("orders_text"),
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    settings: Settings = Settings(),
) -> DataFrame:
    """Preview the JSON record that a dry run would log for each account."""
    as_of = get_trading_date(run_time)
    raw_orders = spark.read.schema(BROKER_ORDERS_SCHEMA).parquet(
        f"{data_dir}/broker_orders.parquet"
    )
    sent_today = raw_orders.filter(
        F.col("client_order_id").startswith(settings.day_prefix(as_of))
    )

    decisions = apply_pre_trade_checks(
        build_daily_plan(spark, data_dir, as_of, settings), sent_today
    )
    return build_run_records(decisions, run_time, dry_run=True).select(
        "account_id",
        "et_run_date",
        "any_failure",
        F.size("decisions").alias("n_symbols"),
        F.to_json(F.struct("*"), {"timeZone": MARKET_ZONE.key}).alias("record"),
    )


def stale_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the stale orders the day's run would cancel, with counts per account and symbol."""
    ensure_checkpoint_dir(spark)
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    assets = spark.read.schema(ASSETS_SCHEMA).parquet(f"{data_dir}/assets.parquet")

    holdings = resolve_account_holdings(accounts, universe, weights)
    orders = load_orders(spark, data_dir, open_only=True)
    stale = find_stale_orders(
        orders, holdings, assets, settings.day_prefix(as_of)
    ).checkpoint()
    stale_with_counts = with_group_totals(
        stale, HOLDING_KEY, "id", {"n_stale": (F.sum, F.lit(1))}
    )
    return stale_with_counts.select(*stale.columns, "n_stale")


def last_closed_bars(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the last two closes and signal for each symbol and date covered by a run request."""
    requests = spark.read.schema(RUN_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/run_requests.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )

    # Limit the bar scan to the requests' date range. With no requests, any fallback date works.
    request_dates = requests.select(
        "account_id", to_market_date("requested_at").alias("as_of")
    )
    start_date, end_date = request_dates.agg(F.min("as_of"), F.max("as_of")).first()
    start_date = start_date or AS_OF
    end_date = end_date or AS_OF
    bars = load_bars(spark, data_dir, settings.signal_start(start_date), end_date)
    signals = closed_bar_signals(bars, start_date, end_date, settings)

    # Each account's set is bounded by the number of calendar days, regardless of request count.
    dates_by_account = request_dates.groupBy("account_id").agg(
        F.collect_set("as_of").alias("days")
    )
    symbol_dates = (
        salted_join(
            universe, dates_by_account, ["account_id"], "symbol", rows_per_slice=10_000
        )
        .select("symbol", F.explode("days").alias("as_of"))
        .distinct()
    )
    return symbol_dates.join(signals, ["symbol", "as_of"], "left").select(
        "symbol",
        "as_of",
        F.when(F.col("signal").isNull(), "too_few_bars")
        .otherwise("ok")
        .alias("status"),
        "prev_prev_date",
        "prev_date",
        "prev_prev_close",
        "prev_close",
        "lag_return",
        "signal",
    )


def order_signal_audit(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Reconcile past ``open`` and ``flip_close`` orders with signals recomputed from current bars.

    The side of these orders identifies the signal that was traded. A ``differs`` verdict means the
    run used bar data that was incorrect or incomplete at the time.
    """
    orders = load_orders(spark, data_dir)

    # Limit the bar scan to the orders' date range. With no orders, any fallback date works.
    bounds = orders.agg(
        to_market_date(F.min("created_at")), to_market_date(F.max("created_at"))
    )
    start_date, end_date = bounds.first()
    start_date = start_date or AS_OF
    end_date = end_date or AS_OF
    bars = load_bars(spark, data_dir, settings.signal_start(start_date), end_date)
    signals = closed_bar_signals(bars, start_date, end_date, settings).select(
        "symbol", F.col("as_of").alias("et_date"), F.col("signal").alias("bar_signal")
    )

    key_parts = [
        F.lit(settings.order_key_prefix),
        F.col("et_date").cast("string"),
        "symbol",
    ]
    signal_keys = [
        F.concat_ws("-", *key_parts, F.lit(action)) for action in ("open", "flip_close")
    ]
    verdict = (
        F.when(F.col("bar_signal").isNull(), "no_signal")
        .when(F.col("bar_signal") == F.col("order_signal"), "agrees")
        .otherwise("differs")
    )
    return (
        orders.withColumn("et_date", to_market_date("created_at"))
        .filter(
            F.col("side").isin("buy", "sell")
            & F.col("client_order_id").isin(signal_keys)
        )
        .withColumn("order_signal", F.when(F.col("side") == "buy", 1).otherwise(-1))
        .join(signals, ["symbol", "et_date"], "left")
        .withColumn("verdict", verdict)
        .select("id", *HOLDING_KEY, "et_date", "order_signal", "bar_signal", "verdict")
    )
