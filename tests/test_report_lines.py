"""The report's text for hand-made summary rows, against the lines written out."""

from datetime import date

from barlytics.plans import analysis

SUMMARY = (
    "ticker string, total_return double, avg_daily_return double, volatility double, sharpe_ratio double, "
    "max_drawdown double, beats_benchmark_return boolean, beats_benchmark_sharpe boolean, n_days bigint, "
    "start_date date, buy_and_hold double, ma_crossover double, exposure double"
)
MODELS = ", lr_return double, rf_return double, lr_exposure double, rf_exposure double, base_rate double, ml_n_days bigint, ml_start_date date"
WHOLE = ("LONG", 12.341, 0.049, 1.2, 0.614, -30.0, True, False, 556, date(2024, 10, 18), 1.79, 1.436, 0.8519)
SHORT = ("NEWCO", None, -0.001, 2.675, 0.125, 0.0, False, None, None, None, None, None, None)
PERIODS = [("LONG", date(2017, 1, 3), date(2027, 1, 8)), ("NEWCO", date(2026, 12, 1), date(2027, 1, 8))]

LONG_MEASURES = [
    "Total Return (2017-01-03 to 2027-01-08): 12.34%",
    "Avg Daily Return: 0.05%",
    "Daily Volatility: 1.20%",
    "Sharpe Ratio (ann.): 0.61",
    "Max Drawdown: -30.00%",
    "Beats benchmark return: True",
    "Beats benchmark Sharpe: False",
]
LONG_BACKTEST = ["Backtest window: 556 days from 2024-10-18", "Buy and hold: 1.79x", "MA crossover: 1.44x (in market 85.2%)"]
LONG_MODELS = ["Random forest: 1.63x (in market 84.9%)", "Logistic regression: 1.55x (in market 83.7%)", "Actual up days: 53.1%"]
SHORT_MEASURES = [
    "Total Return (2026-12-01 to 2027-01-08): nan%",
    "Avg Daily Return: -0.00%",
    "Daily Volatility: 2.67%",
    "Sharpe Ratio (ann.): 0.12",
    "Max Drawdown: 0.00%",
    "Beats benchmark return: False",
    "Beats benchmark Sharpe: False",
]


def texts(spark, rows, schema):
    periods = spark.createDataFrame(PERIODS, "ticker string, first_date date, last_date date")
    return analysis.report_text(spark.createDataFrame(rows, schema), periods)


def test_stocks_with_and_without_models(spark):
    none = (None,) * 7
    rows = [(*WHOLE, 1.55, 1.63, 0.837, 0.849, 0.531, 555, date(2024, 10, 18)), (*SHORT, *none)]
    got = {r.ticker: r for r in texts(spark, rows, SUMMARY + MODELS).collect()}
    assert got["LONG"].measures.split("\n") == LONG_MEASURES
    assert got["LONG"].backtest.split("\n") == LONG_BACKTEST
    assert got["LONG"].models.split("\n") == LONG_MODELS
    assert got["NEWCO"].measures.split("\n") == SHORT_MEASURES
    assert got["NEWCO"].backtest is None and got["NEWCO"].models is None


def test_run_without_models_as_numbered_lines(spark):
    lines = analysis.report_lines(texts(spark, [WHOLE, SHORT], SUMMARY)).orderBy("ticker", "line_no").collect()
    assert [(r.ticker, r.line_no, r.text) for r in lines] == [
        *[("LONG", i, t) for i, t in enumerate(LONG_MEASURES + LONG_BACKTEST, 1)],
        *[("NEWCO", i, t) for i, t in enumerate(SHORT_MEASURES, 1)],
    ]
