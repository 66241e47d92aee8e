"""Jobs that compare strategies with each other, and stored results with today's prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import by_ticker, running
from barlytics.operators import confidence, folds, least_risk, seamless, signals, stretches, studies, walkforward
from barlytics.plans.bars import BENCHMARK, marked_backtest
from barlytics.plans.models import MODEL_SIGNALS
from barlytics.plans.store import upsert_prices
from barlytics.schemas import BUY_AND_HOLD, DATE, FEATURES, LOGISTIC_REGRESSION, MA_CROSSOVER, RANDOM_FOREST, RESULTS_KEY, RUN_DATE, STRATEGY, TICKER
from barlytics.session import run_folder
from barlytics.sources.store import write_version
from barlytics.sources.tables import read_prices, read_results, read_vendor_bars, read_watchlist
from barlytics.sources.universe import MAX_AGE, MIN_ROWS

VALUES = ("cumulative_return", "pct_days_in_market", "n_days", "window_start")


def seamless_history(spark: SparkSession, base: str) -> DataFrame:
    """Each landed ticker's growth, chained from returns within single downloads."""
    return seamless.seamless_history(read_vendor_bars(spark, base))


def crossover_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker and year, the moving-average pair that did best before it, and its result in it."""
    return studies.crossover_tuning(read_prices(spark, base))


def portfolio_backtest(spark: SparkSession, base: str, benchmark: str = BENCHMARK) -> DataFrame:
    """The requested stocks as one equally weighted portfolio, held or traded, against the benchmark."""
    stocks = read_watchlist(spark, base).where(F.col("role") == "stock")
    return studies.portfolio_backtest(read_prices(spark, base), stocks, benchmark)


def _fold_rows(marked: DataFrame) -> DataFrame:
    """The usable feature rows of a marked backtest, with their folds."""
    return folds.walk_forward_folds(marked.where(F.col("_row_idx").isNotNull()))


def _all_positions(spark: SparkSession, base: str, benchmark: str) -> DataFrame:
    """Predicted rows of all stocks with the models' signals and the crossover's signal and position."""
    marked = marked_backtest(read_prices(spark, base).where(F.col(TICKER) != benchmark))
    marked = marked.withColumn("position", F.lag("signal").over(by_ticker()))
    return walkforward.walk_forward_predictions(_fold_rows(marked), carry=("daily_return", "signal", "position"))


def strategy_study(spark: SparkSession, base: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Whether any strategy beats holding over all tickers, and which days it held."""
    return studies.strategy_study(_all_positions(spark, base, benchmark))


def lead_confidence(spark: SparkSession, base: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Each timing strategy's mean daily lead over holding, with a 95 percent interval from resampled days."""
    return confidence.lead_confidence(_all_positions(spark, base, benchmark))


def phase_study(spark: SparkSession, base: str) -> DataFrame:
    """Crossover and buy-and-hold in each rising and falling phase of every ticker."""
    return stretches.phase_study(read_prices(spark, base))


def market_regimes(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's history split into stretches of even volatility."""
    return stretches.market_regimes(read_prices(spark, base))


def least_risk_portfolio(spark: SparkSession, base: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Monthly weights of the requested stocks for the least risk, and what each returned."""
    stocks = read_watchlist(spark, base).where(F.col("role") == "stock")
    return least_risk.least_risk_portfolio(read_prices(spark, base), stocks, benchmark)


def _so_far(in_window: Column, returns: str, signal: Column, days: Column) -> Column:
    """A strategy's stored values if its window ended with the current row."""
    w = running()
    return F.struct(
        F.product(F.when(in_window, 1 + F.col(returns))).over(w).alias(VALUES[0]),
        F.avg(F.when(in_window, signal)).over(w).cast("double").alias(VALUES[1]),
        F.count(F.when(in_window, days)).over(w).alias(VALUES[2]),
        F.min(F.when(in_window, F.col(DATE))).over(w).alias(VALUES[3]),
    )


def restated_results(results: DataFrame, prices: DataFrame, folder: str) -> DataFrame:
    """Stored results recomputed from the bars of ``prices`` before each run, with a ``restated`` flag.

    All runs of a ticker share the start of their windows, and a fold is fitted
    on earlier rows only. So one pass with running values serves every run: each
    takes those of its last bar. Models are fitted once per fold, not per run.
    A run's last bar has no next day, hence the models' values are those of the
    bar before. Rows that can't be restated keep their stored values.
    ``folder`` takes the backtest and the predictions, which are read again.
    """
    spark = results.sparkSession
    of_model = F.col(STRATEGY).isin(LOGISTIC_REGRESSION, RANDOM_FOREST)
    runs = results.groupBy(TICKER).agg(F.max(RUN_DATE).alias("until"), F.max(of_model).alias("modelled"))
    needed = prices.join(runs, TICKER).where(F.col(DATE) < F.col("until"))
    columns = [TICKER, DATE, "modelled", "daily_return", "strategy_return", "signal", "sma_200", *FEATURES, "target", "_row_idx"]
    marked = spark.read.parquet(write_version(marked_backtest(needed).select(*columns), f"{folder}/bars"))

    predictions = walkforward.walk_forward_predictions(_fold_rows(marked.where("modelled")), carry=("daily_return",))
    traded = signals.signal_backtest(spark.read.parquet(write_version(predictions, f"{folder}/predictions")), MODEL_SIGNALS)
    always = F.lit(True)
    models = traded.select(TICKER, DATE, *(_so_far(always, f"{m}_return", F.col(s), F.col(f"{m}_return")).alias(m) for m, s in MODEL_SIGNALS.items()))

    warm = F.col("sma_200").isNotNull()
    out_of_sample = warm & F.col("predicting")
    bars = marked.withColumn("predicting", F.coalesce(F.max("_row_idx").over(running()) >= folds.INITIAL_TRAIN, F.lit(False)))
    one = F.lit(1)
    bars = bars.select(
        TICKER,
        DATE,
        F.count(one).over(running()).alias("n_bars"),
        _so_far(warm, "daily_return", one, one).alias("holding"),
        _so_far(warm, "strategy_return", F.col("signal"), one).alias("crossover"),
        _so_far(out_of_sample, "daily_return", one, one).alias("holding_aligned"),
        _so_far(out_of_sample, "strategy_return", F.col("signal"), one).alias("crossover_aligned"),
    ).join(models, [TICKER, DATE], "left")
    earlier = by_ticker().rowsBetween(Window.unboundedPreceding, -1)
    bars = bars.withColumns({m: F.last(m, ignorenulls=True).over(earlier) for m in MODEL_SIGNALS})

    # Runs sort before the bar of their own day, so the last bar seen is the newest before the run.
    states = bars.select(TICKER, DATE, F.lit(1).alias("is_bar"), F.struct(*[c for c in bars.columns if c != TICKER]).alias("state"))
    with_models = F.max(of_model).over(Window.partitionBy(TICKER, RUN_DATE))
    stored = results.withColumn("with_models", with_models)
    asked = stored.select(TICKER, F.col(RUN_DATE).alias(DATE), F.lit(0).alias("is_bar"), F.struct("with_models", STRATEGY, *VALUES).alias("stored"))
    last_bar = F.last("state", ignorenulls=True).over(Window.partitionBy(TICKER).orderBy(DATE, "is_bar").rowsBetween(Window.unboundedPreceding, 0))
    rows = states.unionByName(asked, allowMissingColumns=True).withColumn("state", last_bar).where("is_bar = 0")

    name, aligned = F.col(f"stored.{STRATEGY}"), F.col("stored.with_models") & F.col("state.lr").isNotNull()
    new = (
        F.when((name == BUY_AND_HOLD) & aligned, F.col("state.holding_aligned"))
        .when(name == BUY_AND_HOLD, F.col("state.holding"))
        .when((name == MA_CROSSOVER) & aligned, F.col("state.crossover_aligned"))
        .when(name == MA_CROSSOVER, F.col("state.crossover"))
        .when((name == LOGISTIC_REGRESSION) & aligned, F.col("state.lr"))
        .when((name == RANDOM_FOREST) & aligned, F.col("state.rf"))
    )
    usable = (F.col("state.n_bars") >= MIN_ROWS) & (F.date_diff(DATE, "state.date") <= MAX_AGE.days) & F.col("new.window_start").isNotNull()
    rows = rows.withColumn("new", new).withColumn("restated", F.coalesce(usable, F.lit(False)))
    values = [F.when(F.col("restated"), F.col(f"new.{v}")).otherwise(F.col(f"stored.{v}")).alias(v) for v in VALUES]
    return rows.select(TICKER, F.col(DATE).alias(RUN_DATE), name.alias(STRATEGY), *values, "restated")


def restate_results(spark: SparkSession, base: str) -> DataFrame:
    """Every stored result on today's prices, from bars before its run, written as a new version."""
    folder = run_folder(spark, "restated_results")
    restated = restated_results(read_results(spark, base), upsert_prices(spark, base), folder)
    return spark.read.parquet(write_version(restated, f"{folder}/stored_results", sort_by=RESULTS_KEY))
