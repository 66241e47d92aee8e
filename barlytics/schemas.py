"""Declared schemas of the tables the engine reads and writes.

Stored tables are flat: keys are non-null and unique together, every other
column is nullable. Readers apply these schemas instead of inferring one, so a
vendor file with extra or reordered columns still lands in a fixed shape.
"""

from pyspark.sql import types as T

TICKER = "ticker"
DATE = "date"
RUN_DATE = "run_date"
STRATEGY = "strategy_name"

PRICE_KEY = (TICKER, DATE)
METRICS_KEY = (TICKER, RUN_DATE)
RESULTS_KEY = (TICKER, RUN_DATE, STRATEGY)

# Names of the strategies stored in backtest results.
BUY_AND_HOLD = "buy_and_hold"
MA_CROSSOVER = "ma_crossover"
LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"

PRICES = T.StructType(
    [
        T.StructField(TICKER, T.StringType(), False),
        T.StructField(DATE, T.DateType(), False),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField(TICKER, T.StringType(), False),
        T.StructField(RUN_DATE, T.DateType(), False),
        T.StructField("total_return", T.DoubleType()),
        T.StructField("daily_volatility", T.DoubleType()),
        T.StructField("sharpe_ratio", T.DoubleType()),
        T.StructField("max_drawdown", T.DoubleType()),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField(TICKER, T.StringType(), False),
        T.StructField(RUN_DATE, T.DateType(), False),
        T.StructField(STRATEGY, T.StringType(), False),
        T.StructField("cumulative_return", T.DoubleType()),
        T.StructField("pct_days_in_market", T.DoubleType()),
        T.StructField("n_days", T.LongType()),
        T.StructField("window_start", T.DateType()),
    ]
)

# Landed vendor downloads: one row per bar in landing order. Dividends and
# Splits are vendor extras that the stored schema drops.
VENDOR_BARS = T.StructType(
    [
        T.StructField(TICKER, T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Splits", T.DoubleType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField(TICKER, T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField(TICKER, T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

# The six model features, in the order the learners see them.
FEATURES = (
    "ma50_ratio",
    "ma200_ratio",
    "momentum_5",
    "momentum_10",
    "volatility_10",
    "volume_change",
)
