"""Jobs over the store: ingest, upserts, refresh, audits and stored-result queries.

Jobs that change a table write its next version under a new folder of the
session's shared checkpoint folder and return the table read back from there;
the input tables are never written.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import audit, crossover, metrics, quality, results, revisions
from barlytics.operators.series import return_series
from barlytics.plans.bars import BENCHMARK
from barlytics.plans.refresh import refresh_decisions as decide_refresh
from barlytics.plans.refresh import refresh_prices as refresh_store
from barlytics.schemas import DATE, METRICS_KEY, PRICE_KEY, RESULTS_KEY, RUN_DATE, TICKER
from barlytics.session import run_folder
from barlytics.sources import universe
from barlytics.sources.store import upsert, write_version
from barlytics.sources.tables import (
    read_fetch_log,
    read_metrics,
    read_prices,
    read_results,
    read_vendor_bars,
    read_watchlist,
)
from barlytics.sources.vendor import ingest_vendor_bars as reduce_landings

AS_OF = datetime(2027, 1, 9, 12, 0, 0)  # the run's clock for the stored sample tables
RUN_DATE_DEFAULT = date(2027, 1, 9)
RERUN_DATE = date(2026, 12, 1)  # a run date that already has stored rows


def ingest_vendor_bars(spark: SparkSession, base: str) -> DataFrame:
    """Landed vendor bars reduced to one cleaned bar per ticker and calendar day."""
    return reduce_landings(read_vendor_bars(spark, base))


def upsert_prices(spark: SparkSession, base: str) -> DataFrame:
    """All ingested vendor bars merged into the stored prices, written as a new version."""
    batch = reduce_landings(read_vendor_bars(spark, base))
    return upsert(read_prices(spark, base), batch, PRICE_KEY, run_folder(spark, "price_store"))


def refresh_prices(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """The store after refreshing every stale requested ticker from its landed bars."""
    return refresh_store(
        read_prices(spark, base),
        read_watchlist(spark, base),
        read_vendor_bars(spark, base),
        as_of,
        run_folder(spark, "price_store"),
    )


def refresh_decisions(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per requested ticker, whether a refresh at ``as_of`` keeps the stored copy or ingests, and why."""
    return decide_refresh(read_watchlist(spark, base), read_prices(spark, base), read_vendor_bars(spark, base), as_of)


def batch_landing_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each logged download checked against the rows that landed."""
    return audit.batch_landing_audit(read_fetch_log(spark, base), read_vendor_bars(spark, base))


def validate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every key value of the stored tables with a NULL part or more than one row."""
    return audit.validate_keys(
        [
            ("price_store", read_prices(spark, base), PRICE_KEY),
            ("stored_metrics", read_metrics(spark, base), METRICS_KEY),
            ("stored_results", read_results(spark, base), RESULTS_KEY),
        ]
    )


def metric_rows(metric_table: DataFrame, run_date) -> DataFrame:
    """Stored-metrics rows from ticker_metrics; the average daily return is not stored."""
    return metric_table.select(
        TICKER,
        F.lit(run_date.isoformat()).cast("date").alias(RUN_DATE),
        "total_return",
        F.col("volatility").alias("daily_volatility"),
        "sharpe_ratio",
        "max_drawdown",
    )


def upsert_metrics(spark: SparkSession, base: str, run_date: date = RERUN_DATE, benchmark: str = BENCHMARK) -> DataFrame:
    """Four metrics per non-benchmark ticker stored for ``run_date``, replacing same-key rows."""
    prices = read_prices(spark, base).where(F.col(TICKER) != benchmark)
    new_rows = metric_rows(metrics.ticker_metrics(prices), run_date)
    return upsert(read_metrics(spark, base), new_rows, METRICS_KEY, run_folder(spark, "stored_metrics"))


def upsert_results(spark: SparkSession, base: str, run_date: date = RERUN_DATE, benchmark: str = BENCHMARK) -> DataFrame:
    """Crossover and buy-and-hold rows per ticker for ``run_date``; other strategies' rows stay."""
    prices = read_prices(spark, base).where(F.col(TICKER) != benchmark)
    summary = crossover.strategy_summary(crossover.crossover_backtest(prices))
    new_rows = results.crossover_result_rows(summary, run_date)
    return upsert(read_results(spark, base), new_rows, RESULTS_KEY, run_folder(spark, "stored_results"))


def metrics_as_known(spark: SparkSession, base: str) -> DataFrame:
    """Every stored run's metrics on the bars that had landed before it, and how many of those were revised later."""
    return revisions.metrics_as_known(read_metrics(spark, base), read_vendor_bars(spark, base), read_fetch_log(spark, base))


def adjusted_history(spark: SparkSession, base: str) -> DataFrame:
    """All landed bars on the newest basis of splits and dividends."""
    return revisions.adjusted_history(read_vendor_bars(spark, base), read_fetch_log(spark, base))


def trusted_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics without suspicious closes, which are written to a quarantine table and listed by date."""
    bars = quality.with_suspicion(read_prices(spark, base))
    kept = metrics.ticker_metrics(bars.where(~F.col("suspicious")))
    path = write_version(bars.where("suspicious").drop("suspicious"), run_folder(spark, "quarantine"), sort_by=PRICE_KEY)
    dates = F.array_sort(F.collect_list(DATE)).alias("suspect_dates")
    suspects = spark.read.schema(read_prices(spark, base).schema).parquet(path).groupBy(TICKER).agg(dates)
    none = F.array().cast("array<date>")
    listed = kept.join(suspects, TICKER, "left").withColumn("suspect_dates", F.coalesce("suspect_dates", none))
    return listed.select(TICKER, F.size("suspect_dates").cast("long").alias("n_suspect"), "suspect_dates", *metrics.METRIC_COLUMNS)


def resolve_universe(spark: SparkSession, base: str) -> DataFrame:
    """Each requested (ticker, role) with its request count and stored or landed presence."""
    return universe.resolve_universe(read_watchlist(spark, base), read_prices(spark, base), read_vendor_bars(spark, base))


def _requested(spark: SparkSession, base: str) -> DataFrame:
    return universe.requested_tickers(read_watchlist(spark, base))


def load_prices(spark: SparkSession, base: str, start_date: date | None = date(2025, 1, 1)) -> DataFrame:
    """Requested tickers' bars from ``start_date`` on (None: all), with return and growth of the loaded rows."""
    rows = read_prices(spark, base).join(_requested(spark, base), TICKER, "left_semi")
    if start_date is not None:
        rows = rows.where(F.col(DATE) >= F.lit(start_date.isoformat()).cast("date"))
    return return_series(rows).drop("drawdown")


def fetch_prices(spark: SparkSession, base: str) -> DataFrame:
    """Requested tickers' whole history after a refresh, with return and growth."""
    rows = refresh_prices(spark, base).join(_requested(spark, base), TICKER, "left_semi")
    return return_series(rows).drop("drawdown")


def trailing_period(spark: SparkSession, base: str, as_of: date = RUN_DATE_DEFAULT, months: int = 60) -> DataFrame:
    """Requested tickers' bars in the look-back period ending on ``as_of``."""
    return universe.trailing_period(read_prices(spark, base), _requested(spark, base), as_of, months)


def price_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars per requested ticker, 0 for none."""
    return universe.stored_coverage(_requested(spark, base), read_prices(spark, base)).select(TICKER, "n_rows")


def latest_stored_date(spark: SparkSession, base: str) -> DataFrame:
    """Newest stored bar date per requested ticker, NULL for none."""
    return universe.stored_coverage(_requested(spark, base), read_prices(spark, base)).select(TICKER, "latest_date")


def freshness(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Whether each requested ticker's stored copy is usable at ``as_of``."""
    return universe.freshness(_requested(spark, base), read_prices(spark, base), as_of)


def latest_run_per_ticker(spark: SparkSession, base: str) -> DataFrame:
    """Stored results from each ticker's own newest run."""
    return results.latest_run_per_ticker(read_results(spark, base))


def latest_run_global(spark: SparkSession, base: str) -> DataFrame:
    """Stored results from the newest run date of the whole table."""
    return results.latest_run_global(read_results(spark, base))


def strategy_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's strategies ranked within its newest run."""
    return results.strategy_leaderboard(read_results(spark, base))


def strategy_averages(spark: SparkSession, base: str) -> DataFrame:
    """Per strategy averages across tickers in the newest run."""
    return results.strategy_averages(read_results(spark, base))


def window_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Whether each requested ticker's newest run shares one window."""
    return results.window_consistency(_requested(spark, base), read_results(spark, base))


def live_metrics(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every ticker's metrics, updated while vendor_bars stream in; ``root`` is as in ``stream_ingest_bars``."""
    from barlytics.sources.tables import table_path
    from barlytics.streaming.landings import read_landings
    from barlytics.streaming.live import LiveMetrics

    live = LiveMetrics(read_prices(spark, base), root or run_folder(spark, "live_metrics"))
    live.run(read_landings(spark, table_path(base, "vendor_bars"))).awaitTermination()
    return live.metrics.read()


def stream_ingest_bars(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The store after applying vendor_bars read as a stream of landings.

    Progress is kept under ``root``: a job that is started again with the same
    one goes on where the last stopped. Without one, a new folder is used.
    """
    from barlytics.sources.tables import table_path
    from barlytics.streaming.landings import read_landings, stream_ingest

    landings = read_landings(spark, table_path(base, "vendor_bars"))
    return stream_ingest(read_prices(spark, base), landings, root or run_folder(spark, "stream_ingest"))
