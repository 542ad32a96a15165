"""Current account exposure from broker positions, and historical exposure from snapshots."""

from datetime import date
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite, format_display_number
from ebbtide.functions.skew import salted_join
from ebbtide.operators.performance import get_daily_equity
from ebbtide.operators.portfolio import (
    HOLDERS_PER_SLICE,
    HOLDING_KEY,
    resolve_account_holdings,
)
from ebbtide.operators.signals import compute_reversal_series
from ebbtide.settings import AS_OF, Settings
from ebbtide.sources.bars import load_bars
from ebbtide.sources.broker import parse_positions
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    BROKER_POSITIONS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    UNIVERSE_SCHEMA,
    WEIGHTS_SCHEMA,
)


def summarize_exposure(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate parsed positions into a count, gross value and unrealized P&L per account.

    ``position_text`` is ``flat``, a description of the only position, or a summary of the totals.
    """
    totals = positions.groupBy("account_id").agg(
        F.count("*").alias("n_positions"),
        F.sum(F.abs("market_value")).alias("gross_value"),
        F.sum("unrealized_pl").alias("unrealized_pl"),
        F.min(F.struct("symbol", "side", "qty", "avg_entry_price")).alias("only"),
    )

    n_positions = F.col("n_positions")
    gross = F.col("gross_value")
    unrealized = F.col("unrealized_pl")
    entry_price = F.coalesce("only.avg_entry_price", F.lit(0.0))
    single_position_text = F.format_string(
        "%d %s %s @ $%s",
        "only.qty",
        "only.symbol",
        "only.side",
        format_display_number(entry_price, 2, settle_decimals=6),
    )
    multi_position_text = F.format_string(
        "%d positions, gross $%s, unrealized %s",
        n_positions,
        format_display_number(gross, 0, grouped=True, settle_decimals=6),
        format_display_number(
            unrealized, 2, signed=True, grouped=True, settle_decimals=6
        ),
    )
    position_text = (
        F.when(n_positions == 0, "flat")
        .when(n_positions == 1, single_position_text)
        .otherwise(multi_position_text)
    )
    return (
        accounts.join(totals, "account_id", "left")
        .fillna({"n_positions": 0, "gross_value": 0.0, "unrealized_pl": 0.0})
        .select(
            "account_id",
            n_positions,
            gross,
            unrealized,
            position_text.alias("position_text"),
        )
    )


def break_down_holdings(holdings: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each configured symbol with its target weight and position (``flat`` if none).

    An account without valid settings has no configured symbols, so its current positions are
    returned with weight 0.
    """
    configured = (
        holdings.select(*HOLDING_KEY, "weight")
        .join(positions, HOLDING_KEY, "left")
        .fillna({"side": "flat", "qty": 0})
    )
    configured_accounts = holdings.select(
        "account_id", F.lit(True).alias("has_list")
    ).distinct()
    unconfigured = (
        salted_join(
            positions, configured_accounts, ["account_id"], "symbol", how="left"
        )
        .filter(F.col("has_list").isNull())
        .select(*positions.columns, F.lit(0.0).alias("weight"))
    )
    return configured.unionByName(unconfigured).select(
        *HOLDING_KEY,
        "weight",
        "side",
        "qty",
        "avg_entry_price",
        "market_value",
        "unrealized_pl",
    )


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current exposure metrics and a one-line text summary."""
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )
    return summarize_exposure(accounts, parse_positions(positions))


def holdings_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's target weights alongside its current positions in those symbols."""
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )

    holdings = resolve_account_holdings(accounts, universe, weights)
    return break_down_holdings(holdings, parse_positions(positions))


def position_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed and available-to-trade quantities of each symbol in an account's universe."""
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )
    return (
        universe.distinct()
        .join(parse_positions(positions), HOLDING_KEY, "left")
        .fillna({"signed_qty": 0, "available_qty": 0})
        .select(*HOLDING_KEY, "signed_qty", "available_qty")
    )


def holdings_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    tail_days: int = 20,
) -> DataFrame:
    """Estimate the one-day risk of current holdings by historical simulation over the lookback.

    ``value_at_risk`` is the loss reached on one day in ``tail_days``, and ``expected_shortfall``
    is the mean loss on those days. Positions are valued at their latest close. Positions in symbols
    with no return history are counted in ``n_unmeasured`` and excluded from the risk metrics.
    """
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    # The lookback bounds both collected arrays: returns per symbol here, losses per account below.
    daily_return = F.struct("et_date", F.expm1("log_return").alias("gain"))
    return_history = (
        series.filter(F.col("log_return").isNotNull())
        .groupBy("symbol")
        .agg(
            F.max_by("close", "et_date").alias("close"),
            F.collect_list(daily_return).alias("moves"),
        )
    )
    open_positions = parse_positions(positions).filter(F.col("signed_qty") != 0)

    # A position with no returns keeps one row with a null date. Count each position only on its
    # first exploded row.
    losses, n_days = F.col("losses"), F.size("losses")
    tail_losses = F.slice(losses, 1, F.ceil(n_days / tail_days).cast("int"))
    return (
        salted_join(
            open_positions,
            return_history,
            ["symbol"],
            "account_id",
            "left",
            HOLDERS_PER_SLICE,
        )
        .select("*", F.posexplode_outer("moves").alias("place", "move"))
        .groupBy("account_id", "move.et_date")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_counted"),
            F.sum(-F.col("signed_qty") * F.col("close") * F.col("move.gain")).alias(
                "loss"
            ),
        )
        .groupBy("account_id")
        .agg(
            F.sum("n_counted").alias("n_positions"),
            F.sum(F.col("n_counted") * F.isnull("et_date").cast("int")).alias(
                "n_unmeasured"
            ),
            F.sort_array(F.collect_list("loss"), asc=False).alias("losses"),
        )
        .select(
            "account_id",
            "n_positions",
            "n_unmeasured",
            n_days.cast("bigint").alias("n_days"),
            F.array_min(tail_losses).alias("value_at_risk"),
            F.try_divide(
                F.reduce(tail_losses, F.lit(0.0), add), F.size(tail_losses)
            ).alias("expected_shortfall"),
            F.get(losses, 0).alias("worst_loss"),
        )
    )


def snapshot_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity changes per account and symbol between consecutive snapshots in time.

    Snapshots with null ``positions`` are skipped; an empty array means the account is flat.
    """
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )

    signed_quantities = F.transform(
        F.filter("positions", lambda p: p["symbol"].isNotNull() & p["qty"].isNotNull()),
        lambda p: F.struct(
            p["symbol"].alias("symbol"),
            (F.abs(p["qty"]) * F.when(p["side"] == "short", -1).otherwise(1)).alias(
                "qty"
            ),
        ),
    )
    position_snapshots = snapshots.filter(F.col("positions").isNotNull()).select(
        "account_id",
        F.floor(F.unix_seconds("taken_at") / 3600).alias("hour"),
        "taken_at",
        "seq",
        F.sort_array(signed_quantities).alias("held"),
    )

    # Partition by hour to limit skew from high-volume accounts. The first snapshot of each hour is
    # compared with the last snapshot of the account's previous non-empty hour.
    account_window = Window.partitionBy("account_id").orderBy("hour")
    opening_positions = (
        position_snapshots.groupBy("account_id", "hour")
        .agg(F.max_by("held", F.struct("taken_at", "seq")).alias("closing"))
        .select(
            "account_id", "hour", F.lag("closing").over(account_window).alias("opening")
        )
    )
    account_hour_window = Window.partitionBy("account_id", "hour").orderBy(
        "taken_at", "seq"
    )
    changed_snapshots = (
        position_snapshots.join(opening_positions, ["account_id", "hour"])
        .withColumn(
            "held_before",
            F.coalesce(F.lag("held").over(account_hour_window), "opening"),
        )
        .filter(F.col("held_before") != F.col("held"))
    )

    old_and_new_positions = F.concat(
        F.transform("held_before", lambda p: p.withField("is_new", F.lit(False))),
        F.transform("held", lambda p: p.withField("is_new", F.lit(True))),
    )
    old_qty = F.col("old_qty")
    new_qty = F.col("new_qty")
    change_type = (
        F.when(old_qty == 0, "opened")
        .when(new_qty == 0, "closed")
        .when((old_qty > 0) != (new_qty > 0), "flipped")
        .otherwise("resized")
    )
    snapshot_key = ["account_id", "hour", "taken_at", "seq"]
    return (
        changed_snapshots.select(*snapshot_key, F.inline(old_and_new_positions))
        .groupBy(*snapshot_key, "symbol")
        .agg(
            F.sum(F.when(~F.col("is_new"), F.col("qty")).otherwise(0)).alias("old_qty"),
            F.sum(F.when(F.col("is_new"), F.col("qty")).otherwise(0)).alias("new_qty"),
        )
        .filter(old_qty != new_qty)
        .select(
            "seq",
            "account_id",
            "taken_at",
            "symbol",
            old_qty,
            new_qty,
            change_type.alias("change"),
        )
    )


def symbol_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long and short account counts and market values per symbol and day.

    Each account is counted once per day, using the snapshot that provides its daily equity.
    """
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )

    abs_value = F.abs("market_value")
    is_short = F.col("side").eqNullSafe("short")
    account_exposure = (
        snapshots.join(get_daily_equity(snapshots).select("seq"), "seq", "left_semi")
        .select("seq", "et_date", F.inline("positions"))
        .filter(F.col("symbol").isNotNull() & is_finite("market_value"))
        .groupBy("seq", "symbol", "et_date")
        .agg(
            F.sum(F.when(~is_short, abs_value)).alias("long_value"),
            F.sum(F.when(is_short, abs_value)).alias("short_value"),
            F.max(abs_value).alias("largest_value"),
        )
    )
    return account_exposure.groupBy("symbol", "et_date").agg(
        F.count("long_value").alias("n_long"),
        F.count("short_value").alias("n_short"),
        F.coalesce(F.sum("long_value"), F.lit(0.0)).alias("long_value"),
        F.coalesce(F.sum("short_value"), F.lit(0.0)).alias("short_value"),
        F.max("largest_value").alias("largest_value"),
    )
