"""A classifier for well-formed but erroneous quotes, trained on manually reviewed quotes."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.models.linear import fit_and_save, linear_predictor
from ratelake.operators.consensus import MARKET_KEY, consensus_rates
from ratelake.operators.dealing import PARTITION_COLUMN, deal, choose_num_partitions
from ratelake.operators.quotes import QUOTE_KEY, winning_quotes
from ratelake.operators.skew import skew_join
from ratelake.workspace import materialize

FEATURES = ("from_market", "from_own_level", "from_nearest")


def build_quote_features(
    quotes: DataFrame, market: DataFrame | None = None
) -> DataFrame:
    """Compute each distinct valid quote's distance from the consensus, its series' rolling median, and the nearer one.

    Distances are log ratios on a saturating (tanh) scale, so an error of a few percent and a misplaced decimal
    point both stand out from normal noise. Reference rates come from `market`, which must include `quotes` and
    defaults to it. Columns other than a quote's key and rate, such as its label, are preserved.
    """
    final_quotes = materialize(winning_quotes(quotes if market is None else market))
    reference_rates = skew_join(
        _compute_rolling_medians(final_quotes),
        materialize(consensus_rates(final_quotes)),
        MARKET_KEY,
        "inner",
    )

    def distance_expr(reference_rate: str) -> str:
        return f"tanh(abs(ln(exchange_rate) - ln({reference_rate})) / 0.03)"

    return (
        skew_join(
            quotes.drop("base_currency").distinct(), reference_rates, QUOTE_KEY, "inner"
        )
        .selectExpr(
            *quotes.drop(
                *QUOTE_KEY, "base_currency", "exchange_rate", PARTITION_COLUMN
            ).columns,
            f"{distance_expr('if(source_count >= 3, consensus_rate, own_level)')} AS from_market",
            f"{distance_expr('own_level')} AS from_own_level",
        )
        .selectExpr("*", "least(from_market, from_own_level) AS from_nearest")
    )


def with_labels_and_split(
    quotes: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add `label` and `split`: `train` if received before `cutoff`, else `test`; `unlabelled` if there is no label.

    The quotes are counted and repartitioned by id. They keep `PARTITION_COLUMN`, so deduplicating them needs no
    extra shuffle.
    """
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("received_at") < cutoff, "train")
        .otherwise("test")
    )
    labels = reviews.selectExpr("quote_id", "int(is_erroneous) AS label")
    num_partitions = choose_num_partitions(
        quotes.sparkSession, quotes.count() + labels.count()
    )
    # Co-locate adjacent ids, since quotes that arrived together compress better than scattered ones.
    quotes, labels = (
        deal(df, ["quote_id div 1024"], num_partitions) for df in (quotes, labels)
    )
    return quotes.join(
        labels.hint("shuffle_hash"), ["quote_id", PARTITION_COLUMN], "left"
    ).withColumn("split", split)


def train(examples: DataFrame, model_folder: str) -> None:
    """Fit a logistic regression to the `train` split."""
    # Prior: a quote at its reference rate is correct, and one far from it is erroneous.
    prior = [(0, 0, 0, 0), (1, 1, 1, 1)]
    estimator = LogisticRegression(regParam=0.01, maxIter=25)
    fit_and_save(
        estimator, examples.filter("split = 'train'"), FEATURES, prior, model_folder
    )


def score(examples: DataFrame, model_folder: str) -> DataFrame:
    """Add `error_score` using the saved model. It ranges from 0 to 1; higher means more likely to be erroneous."""
    margin = linear_predictor(LogisticRegressionModel.load(model_folder), FEATURES)
    return examples.selectExpr("*", f"1 / (1 + exp(-{margin})) AS error_score")


def held_out_auc(scored: DataFrame) -> float | None:
    """Return the area under the ROC curve on the `test` split, or None if either class is missing from it."""
    held_out = scored.filter("split = 'test'")
    if held_out.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="error_score").evaluate(
        held_out
    )


def _compute_rolling_medians(final_quotes: DataFrame) -> DataFrame:
    """Compute a centered five-row rolling median for each final quote within its series."""
    window = (
        Window.partitionBy("source_id", "quote_currency")
        .orderBy("rate_date")
        .rowsBetween(-2, 2)
    )
    windowed = final_quotes.withColumn(
        "nearby", F.sort_array(F.collect_list("exchange_rate").over(window))
    )
    return windowed.selectExpr(*QUOTE_KEY, "nearby[size(nearby) div 2] AS own_level")
