"""Predict the probability that each existing customer orders again within a year."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.star import Star
from tallyhouse.runtime.scratch import stage

# Point-in-time customer features, as SQL expressions over the fields of ``_features_as_of``.
FEATURES = (
    "idle",
    "sqrt(idle)",
    "log1p((known - idle) * 12)",
    "idle / known",
    "log1p(lines)",
    "log1p(lines_in_period)",
    "log1p(lines_in_last_quarter)",
    "log1p(lines * idle / (known - idle + 0.25))",
)
DAYS_PER_YEAR = 365
# Minimum fraction of historical order lines that precede the label period.
HISTORY_SHARE = 1 / 3
PROBABILITY_DIGITS = 6


def repeat_purchase_scores(star: Star, year: int) -> DataFrame:
    """Score each customer who purchased before ``year`` and flag whether they purchased in it.

    A logistic regression is trained on features from one period earlier, labelled by whether the
    customer then reordered. The period is a year, or less when history is short. Time features are
    measured in periods, so the model transfers to a one-year horizon. Training uses no sales from
    ``year`` onwards, so ``bought_again`` can be used to evaluate ``probability`` without leakage.
    """
    scoring_date = date(year, 1, 1)
    period_days = _lookback_days(star, scoring_date)
    cutoff_date = scoring_date - timedelta(period_days)
    in_label_period = F.col("order_date").between(
        cutoff_date, scoring_date - timedelta(1)
    )
    customers = stage(
        star.dated()
        .sales("customer_key", "order_date", "order_year")
        .dropna(subset="customer_key")
        .groupBy("customer_key")
        .agg(
            _features_as_of(cutoff_date, period_days).alias("earlier"),
            F.bool_or(in_label_period).alias("came_back"),
            _features_as_of(scoring_date, DAYS_PER_YEAR).alias("latest"),
            F.bool_or(F.col("order_year") == year).alias("bought_again"),
        )
        .filter("latest.lines > 0"),
        examples=F.expr("count_if(earlier.lines > 0)"),
    )
    examples = customers.rows.filter("earlier.lines > 0").select(
        "earlier.*", "came_back"
    )
    log_odds = _fit_log_odds(examples, customers.metrics["examples"])
    probability = F.round(1 / (1 + F.exp(-log_odds)), PROBABILITY_DIGITS)
    return customers.rows.select("customer_key", "latest.*", "bought_again").select(
        "customer_key", probability.alias("probability"), "bought_again"
    )


def _lookback_days(star: Star, scoring_date: date) -> int:
    """Return the number of days between the training feature cutoff and ``scoring_date``."""
    age = F.datediff(F.lit(scoring_date), "order_date")
    available_days = (
        star.lines.filter(age > 0).agg(F.percentile(age, 1 - HISTORY_SHARE)).first()[0]
    )
    return min(DAYS_PER_YEAR, int(available_days or DAYS_PER_YEAR))


def _features_as_of(as_of_date: date, period_days: int) -> Column:
    """Aggregate a customer's recency (in periods) and frequency strictly before ``as_of_date``."""
    age = f"datediff(DATE '{as_of_date}', order_date) / {period_days}"
    return F.expr(f"""
        struct(
            min({age}) FILTER (WHERE {age} > 0) AS idle,
            max({age}) FILTER (WHERE {age} > 0) AS known,
            count_if({age} > 0) AS lines,
            count_if({age} > 0 AND {age} <= 1) AS lines_in_period,
            count_if({age} > 0 AND {age} <= 0.25) AS lines_in_last_quarter
        )
        """)


def _fit_log_odds(examples: DataFrame, example_count: int) -> Column:
    """Fit the model and return its log-odds expression. Regularisation decays with sample size.

    One all-zero example per class smooths the fit, so that it is defined for any sales history.
    """
    features = [F.expr(formula) for formula in FEATURES]
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)), "id"
    )
    training = (
        examples.select(
            F.array(*features).alias("values"), F.col("came_back").cast("double")
        )
        .union(pseudo_examples)
        .select(
            array_to_vector("values").alias("features"),
            F.col("came_back").alias("label"),
        )
    )
    reg_param = 0.001 + 5 / (example_count + 2)
    model = LogisticRegression(regParam=reg_param, maxIter=25, tol=1e-5).fit(training)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
