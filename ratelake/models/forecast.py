"""One-step-ahead forecasts of rates against the pivot currency, and a monthly backtest of an AR(1) baseline."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.models.linear import fit_and_save, linear_predictor
from ratelake.operators.consensus import MARKET_KEY, consensus_rates
from ratelake.operators.skew import skew_join
from ratelake.operators.timeseries import series_window, lag_expr, with_log_returns
from ratelake.schemas import RATE_KEY

# A daily log return of at least this magnitude is treated as a data error rather than a market move.
OUTLIER_THRESHOLD = 0.05

FEATURES = ("last_move", "market_gap", "previous_market_gap", "misprint")


def build_forecast_features(rates: DataFrame) -> DataFrame:
    """Build point-in-time features, plus the series' next date and rate, for rates with a single base currency.

    The features are the latest log return, the current and previous deviation from the median of all sources,
    and, for a suspected outlier, the log return needed to revert to the series' recent median.
    """
    prices = rates.selectExpr(
        *RATE_KEY,
        "exchange_rate AS stored_rate",
        "double(exchange_rate) AS exchange_rate",
    )
    recent_rates_sql = ", ".join(lag_expr("exchange_rate", lag) for lag in range(5))
    lead_columns = {
        "next_date": F.lead("rate_date").over(series_window()),
        "next_rate": F.lead("stored_rate").over(series_window()),
    }
    raw_features = (
        with_log_returns(
            skew_join(prices, consensus_rates(prices), MARKET_KEY, "inner")
        )
        .withColumns(lead_columns)
        .selectExpr("*", "ln(consensus_rate / exchange_rate) AS gap")
        .selectExpr(
            "*",
            f"{lag_expr('gap')} AS previous_gap",
            f"sort_array(array_compact(array({recent_rates_sql}))) AS recent",
        )
        .selectExpr("*", "ln(recent[size(recent) div 2] / exchange_rate) AS way_back")
    )

    def zero_if_outlier(expr: str) -> str:
        return f"if(abs(way_back) < {OUTLIER_THRESHOLD} AND abs({expr}) < {OUTLIER_THRESHOLD}, {expr}, 0D)"

    return raw_features.selectExpr(
        "source_id",
        "quote_currency",
        "rate_date",
        "stored_rate AS exchange_rate",
        "next_date",
        "next_rate",
        f"{zero_if_outlier('log_return')} AS last_move",
        f"{zero_if_outlier('gap')} AS market_gap",
        f"{zero_if_outlier('coalesce(previous_gap, gap)')} AS previous_market_gap",
        f"if(abs(way_back) < {OUTLIER_THRESHOLD}, 0D, way_back) AS misprint",
    )


def train(features: DataFrame, cutoff: date, model_folder: str) -> None:
    """Regress the next log return on the features, using only returns realized before `cutoff`."""
    examples = (
        features.filter(F.col("next_date") < cutoff)
        .selectExpr("*", "ln(double(next_rate) / double(exchange_rate)) AS label")
        .filter(f"abs(label - misprint) < {OUTLIER_THRESHOLD}")
    )
    # Prior: normal returns and deviations have no predictive power, and outliers fully revert.
    prior = [
        (0.01, 0, 0, 0, 0),
        (0, 0.01, 0, 0, 0),
        (0, 0, 0.01, 0, 0),
        (0, 0, 0, 1, 1),
    ]
    fit_and_save(
        LinearRegression(fitIntercept=False, solver="normal"),
        examples,
        FEATURES,
        prior,
        model_folder,
    )


def predict(features: DataFrame, model_folder: str) -> DataFrame:
    """Add `predicted_rate` using the saved model, and drop the feature columns."""
    log_return_sql = linear_predictor(
        LinearRegressionModel.load(model_folder), FEATURES
    )
    return features.selectExpr(
        "*", f"double(exchange_rate) * exp({log_return_sql}) AS predicted_rate"
    ).drop(*FEATURES)


def backtest(rates: DataFrame, min_train_rows: int = 30) -> DataFrame:
    """For each currency and month, evaluate an AR(1) model of log returns fitted on all earlier months.

    All fits come from one aggregation: each month is reduced to its moments, and a running sum over the
    months gives the statistics of every training set.
    """
    examples = (
        with_log_returns(rates)
        .selectExpr(
            "quote_currency",
            "trunc(rate_date, 'month') AS month_start",
            f"{lag_expr('log_return')} AS x",
            "log_return AS y",
        )
        .filter(f"abs(x) < {OUTLIER_THRESHOLD} AND abs(y) < {OUTLIER_THRESHOLD}")
    )
    month_key = ["quote_currency", "month_start"]
    coefficients = _fit_expanding_windows(examples).filter(
        F.col("train_rows") >= min_train_rows
    )
    return (
        skew_join(examples, coefficients, month_key, "inner")
        .groupBy(*month_key)
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("train_rows", "intercept", "slope")
            ),
            F.expr("count(*) AS test_rows"),
            F.expr("avg(abs(y - intercept - slope * x)) AS model_mae"),
            F.expr("avg(abs(y)) AS naive_mae"),
        )
        .selectExpr(
            *month_key,
            "train_rows",
            "test_rows",
            "intercept",
            "slope",
            "model_mae",
            "naive_mae",
        )
    )


def _fit_expanding_windows(examples: DataFrame) -> DataFrame:
    monthly_stats = examples.groupBy("quote_currency", "month_start").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr("regr_sxx(y, x) AS sxx"),
        F.expr("regr_sxy(y, x) AS sxy"),
        F.expr("min(x) AS min_x"),
        F.expr("max(x) AS max_x"),
    )
    window_spec = "PARTITION BY quote_currency ORDER BY month_start"
    over_prior_months = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # Center x on the first month's mean to avoid catastrophic cancellation in the sums of squares.
    cumulative_stats = monthly_stats.selectExpr(
        "*", f"mean_x - first(mean_x) OVER ({window_spec}) AS shift"
    ).selectExpr(
        "quote_currency",
        "month_start",
        f"sum(n) {over_prior_months} AS train_rows",
        f"sum(n * mean_x) {over_prior_months} AS sum_x",
        f"sum(n * mean_y) {over_prior_months} AS sum_y",
        f"sum(n * shift) {over_prior_months} AS sum_shift",
        f"sum(sxx + n * shift * shift) {over_prior_months} AS xx",
        f"sum(sxy + n * shift * mean_y) {over_prior_months} AS xy",
        f"min(min_x) {over_prior_months} < max(max_x) {over_prior_months} AS x_varies",
    )
    slope = "try_divide(xy - sum_shift * sum_y / train_rows, xx - sum_shift * sum_shift / train_rows)"
    return cumulative_stats.selectExpr(
        "*", f"coalesce(if(x_varies, {slope}, NULL), 0D) AS slope"
    ).selectExpr(
        "quote_currency",
        "month_start",
        "train_rows",
        "(sum_y - slope * sum_x) / train_rows AS intercept",
        "slope",
    )
