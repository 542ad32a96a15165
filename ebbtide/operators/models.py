"""Model-based signals that use the magnitude of the lagged return as well as its sign.

Every model is evaluated out of sample, on bars later than its training data.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.operators.signals import compute_reversal_series, split_by_time
from ebbtide.settings import AS_OF, HOLDOUT_START, EPSILON, Settings
from ebbtide.sources.bars import load_bars
from ebbtide.sources.storage import new_output_dir

# An extreme move can round a probability to 0 or 1, which would make its log loss infinite.
MIN_PROBABILITY = 1e-9


def lag_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    min_train_rows: int = 30,
) -> DataFrame:
    """Fit a linear regression of return on lagged return per symbol and evaluate it out of sample.

    A negative slope indicates mean reversion. The model is useful if ``test_rmse`` is below
    ``zero_rmse``, the zero-return baseline; ``test_return`` is the return from trading the
    predicted sign. Coefficients and metrics go to the ``as_of`` partition of ``lag_coefficients``.
    """
    output_dir = output_dir or new_output_dir(spark, "lag_regression")
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    # Fitting over a window adds the coefficients to the test rows without a second pass or a join.
    symbol_window = Window.partitionBy("symbol")
    actual = F.col("log_return")
    train_lag = F.when(F.col("in_sample"), F.col("lag_return"))
    test_df = (
        split_by_time(series, settings.in_sample_share)
        .withColumns(
            {
                "n_train": F.count(train_lag).over(symbol_window),
                "lag_deviation": F.stddev_samp(train_lag).over(symbol_window),
                "slope": F.regr_slope(actual, train_lag).over(symbol_window),
                "intercept": F.regr_intercept(actual, train_lag).over(symbol_window),
            }
        )
        .filter(~F.col("in_sample"))
        .filter(
            (F.col("n_train") >= min_train_rows) & (F.col("lag_deviation") > EPSILON)
        )
    )

    predicted = F.col("slope") * F.col("lag_return") + F.col("intercept")
    strategy_log_return = F.when(predicted < -EPSILON, -actual).otherwise(actual)
    models = test_df.groupBy("symbol").agg(
        F.first("n_train").alias("n_train"),
        F.count("*").alias("n_test"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.sqrt(F.avg((actual - predicted) ** 2)).alias("test_rmse"),
        F.sqrt(F.avg(actual**2)).alias("zero_rmse"),
        F.expm1(F.sum(strategy_log_return)).alias("test_return"),
    )

    model_dir = f"{output_dir}/lag_coefficients/as_of={as_of}"
    models.write.mode("overwrite").parquet(model_dir)
    return spark.read.schema(models.schema).parquet(model_dir)


def walk_forward_regression(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    min_train_rows: int = 60,
) -> DataFrame:
    """Predict daily returns with a linear regression fitted on all of the symbol's prior months."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    # An expanding window lets Spark update the fit incrementally instead of refitting every month.
    prior_months_window = (
        Window.partitionBy("symbol")
        .orderBy("month_number")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        series.filter(F.col("lag_return").isNotNull())
        .withColumn("month_number", F.year("et_date") * 12 + F.month("et_date"))
        .withColumns(
            {
                "n_train": F.count("*").over(prior_months_window),
                "lag_deviation": F.stddev_samp("lag_return").over(prior_months_window),
                "slope": F.regr_slope("log_return", "lag_return").over(
                    prior_months_window
                ),
                "intercept": F.regr_intercept("log_return", "lag_return").over(
                    prior_months_window
                ),
            }
        )
        .filter(
            (F.col("n_train") >= min_train_rows) & (F.col("lag_deviation") > EPSILON)
        )
        .select(
            "symbol",
            "et_date",
            "n_train",
            "slope",
            "intercept",
            (F.col("slope") * F.col("lag_return") + F.col("intercept")).alias(
                "predicted_return"
            ),
            "log_return",
        )
    )


def pooled_direction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the probability of an up day from the lagged return, with one model for all symbols.

    Pooling provides a signal for symbols with too little history to fit individually. A logistic
    regression is trained on the bars before ``holdout_start``, saved to ``direction_model`` and
    reloaded to score the holdout set. The examples are saved to ``direction_examples``.
    """
    output_dir = output_dir or new_output_dir(spark, "pooled_direction_model")
    examples_dir = f"{output_dir}/direction_examples/as_of={as_of}"
    model_dir = f"{output_dir}/direction_model/as_of={as_of}"

    examples = (
        compute_reversal_series(
            load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
        )
        .filter(F.col("lag_return").isNotNull())
        .select(
            "symbol",
            "et_date",
            "lag_return",
            (F.col("log_return") > 0).alias("went_up"),
        )
    )
    examples.write.mode("overwrite").parquet(examples_dir)
    examples = spark.read.schema(examples.schema).parquet(examples_dir)

    # Laplace smoothing: one example per class keeps the fit defined on empty or single-class data.
    prior = spark.range(2, numPartitions=1).select(
        F.lit(0.0).alias("lag_return"), (F.col("id") == 1).alias("went_up")
    )
    features = array_to_vector(F.array("lag_return"))
    train_df = (
        examples.filter(F.col("et_date") < holdout_start)
        .select(*prior.columns)
        .unionByName(prior)
        .select(
            features.alias("features"), F.col("went_up").cast("double").alias("label")
        )
    )
    LogisticRegression(family="binomial").fit(train_df).write().overwrite().save(
        model_dir
    )

    holdout_df = examples.filter(F.col("et_date") >= holdout_start).withColumn(
        "features", features
    )
    p_up = F.greatest(vector_to_array("probability")[1], F.lit(MIN_PROBABILITY))
    return (
        LogisticRegressionModel.load(model_dir)
        .transform(holdout_df)
        .withColumn("p_up", F.least(p_up, F.lit(1 - MIN_PROBABILITY)))
        .select("symbol", "et_date", "went_up", "p_up")
    )
