"""Ingest archived text files: CSV price files, JSON snapshot logs and CSV order exports.

Each job reads a directory containing either the ``landing_files`` table (one file per row) or the
raw files. Files overlap and some are malformed. Invalid data is quarantined with a rejection
reason; the source files are never modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import (
    ISO_DATE_PATTERN,
    to_market_date,
    parse_plain_decimal,
)
from ebbtide.sources.broker import EXPORT_FIELDS, EXPORT_RECORD_SCHEMA
from ebbtide.sources.schemas import (
    LANDING_FILES_SCHEMA,
    SNAPSHOT_ORDER_SCHEMA,
    SNAPSHOT_POSITION_SCHEMA,
)
from ebbtide.sources.storage import find_paths, new_output_dir

# The price file header is t,T,s,i,o,h,l,c. Spark column names are case-insensitive, so t and T
# collide and fields are read by position. Spark sets _corrupt_record on a wrong field count.
PRICE_LINE_SCHEMA = """
    bar_date string, closing_time string, symbol string, bar_interval string,
    open string, high string, low string, close string, _corrupt_record string
"""

# Variants preserve each value's JSON type, so a type mismatch affects only its own column.
# They reject objects with duplicate keys, so array elements are first read as JSON strings.
ARCHIVED_LOG_SCHEMA = """array<struct<
    timestamp: variant, et_date: variant, label: variant,
    account: struct<
        equity: variant, cash: variant, buying_power: variant, portfolio_value: variant
    >,
    positions: array<string>, open_orders: array<string>
>>"""
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BALANCE_FIELDS = ["equity", "cash", "buying_power", "portfolio_value"]
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def read_landing_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read files of one kind as landing table rows plus ``path``; empty for a missing directory.

    In a directory of raw files, every file is treated as that kind. The file date comes from the
    filename, falling back to the modification date, and the account from a parent directory named
    ``account_id=<n>``.
    """
    if find_paths(spark, f"{data_dir}/landing_files.parquet"):
        table = spark.read.schema(LANDING_FILES_SCHEMA).parquet(
            f"{data_dir}/landing_files.parquet"
        )
        return table.filter(F.col("kind") == kind).withColumn(
            "path", F.lit(None).cast("string")
        )

    account_from_path = F.regexp_extract("path", r"/account_id=(\d+)/", 1).try_cast(
        "bigint"
    )
    date_from_filename = F.regexp_extract(
        "path", r"(\d{4}-\d\d-\d\d)[^/]*$", 1
    ).try_cast("date")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(find_paths(spark, data_dir))
        .select(
            F.xxhash64("path").alias("file_id"),
            F.lit(kind).alias("kind"),
            account_from_path.alias("account_id"),
            F.coalesce(date_from_filename, to_market_date("modificationTime")).alias(
                "file_date"
            ),
            F.col("content").cast("string").alias("content"),
            "path",
        )
    )


def scan_ohlc_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse daily bars from CSV price files, writing invalid lines to ``rejected_price_lines``.

    Bars are deduplicated by symbol and date, keeping the last valid line from the latest file.
    Dates are used without conversion, since these markets have no local time zone.
    """
    output_dir = output_dir or new_output_dir(spark, "scan_ohlc_csv")
    files = read_landing_files(spark, data_dir, "ohlc_csv")

    normalized_text = F.replace("content", F.lit("\r\n"), F.lit("\n"))
    text_lines = F.split(F.rtrim(normalized_text, F.lit("\n")), "\n")
    # Unpacking with inline parses a line once; field access would parse it for every field.
    fields = F.inline(F.array(F.from_csv("line", PRICE_LINE_SCHEMA, {"quote": ""})))
    bar_date = F.col("bar_date")
    price_columns = ["open", "high", "low", "close"]
    rejection_reason = (
        F.when(F.col("line") == "", "blank_line")
        .when(F.col("_corrupt_record").isNotNull(), "wrong_field_count")
        .when(bar_date.isNull(), "bad_date")
        .when(F.col("symbol").isNull(), "missing_symbol")
        .when(~F.col("bar_interval").eqNullSafe("1d"), "not_daily")
        .when(F.col("close").isNull() | (F.col("close") <= 0), "bad_close")
    )
    lines = (
        files.select(
            "file_id",
            "path",
            "file_date",
            F.posexplode(text_lines).alias("pos", "line"),
        )
        .filter(F.col("pos") > 0)
        .select("*", (F.col("pos") + 1).alias("line_no"), fields)
        .withColumn(
            "bar_date",
            F.when(bar_date.rlike(ISO_DATE_PATTERN), bar_date.try_cast("date")),
        )
        .withColumns({name: parse_plain_decimal(F.col(name)) for name in price_columns})
        .withColumn("reason", rejection_reason)
    )

    (
        lines.filter(F.col("reason").isNotNull())
        .select("file_id", "path", "line_no", "line", "reason")
        .write.mode("overwrite")
        .parquet(f"{output_dir}/rejected_price_lines")
    )

    recency_key = F.struct("file_date", "path", "file_id", "line_no")
    return (
        lines.filter(F.col("reason").isNull())
        .groupBy("symbol", "bar_date")
        .agg(F.max_by(F.struct(*price_columns), recency_key).alias("bar"))
        .select("symbol", "bar_date", "bar.*")
    )


def _extract_json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, else null; a plain cast would turn 5 into ``"5"``."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _extract_json_number(value: Column) -> Column:
    """Extract a JSON number from a variant, else null; a plain cast would accept ``"5"`` and true."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def _parse_json_objects(json_strings: Column, schema: str) -> Column:
    """Parse an array of JSON strings into structs, coercing values like ``"5"`` or 5.0 if possible."""

    def parse_object(json_string: Column) -> Column:
        coerced = F.try_variant_get(F.try_parse_json(json_string), "$", schema)
        return F.coalesce(coerced, F.from_json(json_string, schema))

    return F.transform(json_strings, parse_object)


def scan_snapshot_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse archived snapshot logs, each a JSON array, into entries numbered in file order.

    A log that is not exactly one array of objects is skipped and listed in
    ``damaged_snapshot_logs``, since truncation or a merge conflict makes it impossible to know what
    is missing. Entries are written with their nested arrays to ``archived_snapshots``.
    """
    output_dir = output_dir or new_output_dir(spark, "scan_snapshot_log")
    files = read_landing_files(spark, data_dir, "snapshot_log")

    # from_json ignores anything after the first value. To detect trailing content, wrap each log in
    # an outer array ending with its checksum, a sentinel that is reached only if there is none.
    checksum = F.md5("content")
    wrapped_json = F.format_string('[%s, [{"label": "%s"}]]', "content", checksum)
    parsed = F.from_json(
        wrapped_json, f"array<{ARCHIVED_LOG_SCHEMA}>", STRICT_JSON_OPTIONS
    )
    entries = F.get("parsed", 0)
    sentinel = F.get(F.get("parsed", 1), 0)["label"]
    rejection_reason = (
        F.when(F.coalesce(F.length("content"), F.lit(0)) == 0, "empty")
        .when(
            ~_extract_json_string(sentinel).eqNullSafe(checksum),
            "not_one_array_of_objects",
        )
        .when(
            entries.isNull() | F.exists(entries, F.isnull), "not_one_array_of_objects"
        )
    )
    # The explode keeps Spark from repeating the parse in each of the filters below.
    logs = files.withColumn("parsed", F.explode(F.array(parsed))).withColumn(
        "reason", rejection_reason
    )

    (
        logs.filter(F.col("reason").isNotNull())
        .select("file_id", "path", "account_id", "file_date", "reason")
        .write.mode("overwrite")
        .parquet(f"{output_dir}/damaged_snapshot_logs")
    )

    entry = F.col("entry")
    taken_at = _extract_json_string(entry["timestamp"])
    et_date = _extract_json_string(entry["et_date"])
    timestamp = F.regexp_replace(taken_at, r"^(.{16})(?!:)", "$1:00").try_cast(
        "timestamp"
    )
    balances = [
        _extract_json_number(entry["account"][name]).alias(name)
        for name in BALANCE_FIELDS
    ]
    snapshots = (
        logs.filter(F.col("reason").isNull())
        .select("*", F.posexplode(entries).alias("pos", "entry"))
        .select(
            "file_id",
            "file_date",
            "path",
            (F.col("pos") + 1).alias("entry_no"),
            "account_id",
            F.when(taken_at.rlike(ISO_TIMESTAMP_PATTERN), timestamp).alias("taken_at"),
            F.when(et_date.rlike(ISO_DATE_PATTERN), et_date.try_cast("date")).alias(
                "et_date"
            ),
            _extract_json_string(entry["label"]).alias("label"),
            F.struct(*balances).alias("account"),
            _parse_json_objects(entry["positions"], SNAPSHOT_POSITION_SCHEMA).alias(
                "positions"
            ),
            _parse_json_objects(entry["open_orders"], SNAPSHOT_ORDER_SCHEMA).alias(
                "open_orders"
            ),
        )
    )
    snapshots.write.mode("overwrite").parquet(f"{output_dir}/archived_snapshots")

    stored_snapshots = spark.read.schema(snapshots.schema).parquet(
        f"{output_dir}/archived_snapshots"
    )
    return stored_snapshots.select(
        "file_id",
        "entry_no",
        "account_id",
        "taken_at",
        "et_date",
        "label",
        "account.equity",
        "account.cash",
        F.array_size("positions").alias("n_positions"),
        F.array_size("open_orders").alias("n_open_orders"),
    )


def merge_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild order history from cumulative daily exports, keeping each order's latest state.

    The history is written to ``exported_orders`` with each order's first and last seen dates and
    file count. Invalid records, such as a truncated last line, go to ``rejected_order_records``.
    """
    output_dir = output_dir or new_output_dir(spark, "merge_order_exports")
    files = read_landing_files(spark, data_dir, "orders_csv")

    # Match complete records, allowing quoted fields to span lines. Anything else is matched only to
    # the end of its line, so that an unbalanced quote cannot consume the following records.
    field_pattern = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
    record_pattern = rf"(?:{field_pattern},){{{len(EXPORT_FIELDS) - 1}}}{field_pattern}"
    raw_records = F.regexp_extract_all(
        "content", F.lit(rf"({record_pattern}|[^\n]*?)(?:\r?\n|\r?\z)")
    )

    is_complete = F.col("record").rlike(rf"\A{record_pattern}\z")
    parsed = F.from_csv(
        F.when(is_complete, F.col("record")), EXPORT_RECORD_SCHEMA, {"escape": '"'}
    )
    timestamp_columns = {
        name: F.try_to_timestamp(
            F.concat(name, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")
        )
        for name in ("created_at", "filled_at")
    }
    numeric_columns = {
        name: parse_plain_decimal(F.col(name))
        for name in ("qty", "filled_qty", "filled_avg_price")
    }
    rejection_reason = (
        F.when(F.col("account_id").isNull(), "missing_account")
        .when(F.col("fields").isNull(), "wrong_field_count")
        .when(F.col("id").isNull(), "missing_id")
        .when(F.col("created_at").isNull(), "bad_created_at")
    )
    records = (
        files.select("*", F.posexplode(raw_records).alias("record_no", "record"))
        .filter((F.col("record_no") > 0) & (F.col("record") != ""))
        .withColumn("fields", F.explode(F.array(parsed)))
        .select("*", "fields.*")
        .withColumns(timestamp_columns | numeric_columns)
        .withColumn("reason", rejection_reason)
    )

    (
        records.filter(F.col("reason").isNotNull())
        .select("file_id", "path", "record_no", "record", "reason")
        .write.mode("overwrite")
        .parquet(f"{output_dir}/rejected_order_records")
    )

    order_state = F.struct(
        "created_at",
        "filled_at",
        "symbol",
        "side",
        "qty",
        "filled_qty",
        "status",
        "filled_avg_price",
        "client_order_id",
    )
    history = (
        records.filter(F.col("reason").isNull())
        .groupBy("account_id", "id", "file_date", "path", "file_id")
        .agg(F.min_by(order_state, "record_no").alias("state"))
        .groupBy("account_id", "id")
        .agg(
            F.max_by("state", F.struct("file_date", "path", "file_id")).alias("state"),
            F.min("file_date").alias("first_seen"),
            F.max("file_date").alias("last_seen"),
            F.count("*").alias("n_files"),
        )
        .select("account_id", "id", "state.*", "first_seen", "last_seen", "n_files")
    )
    history.write.mode("overwrite").parquet(f"{output_dir}/exported_orders")
    return spark.read.schema(history.schema).parquet(f"{output_dir}/exported_orders")
