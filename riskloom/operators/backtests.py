"""Backtests of the proxy label and the served model against actual loan outcomes.

Loans are pre-aggregated by customer or request before any join, so a skewed join key
contributes only a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite, null_to_zero
from riskloom.functions.scores import predicted_class, score_band
from riskloom.functions.times import month_start, calendar_months_between
from riskloom.models.model import RiskModel
from riskloom.operators.metrics import (
    CONFUSION_COLUMNS,
    confusion_aggregates,
    evaluate,
    with_rates,
)
from riskloom.operators.ordering import running_totals_by_value
from riskloom.operators.requests import distinct_scores
from riskloom.operators.selection import is_greatest
from riskloom.sources.workspace import materialize


def filter_closed_loans(loans: DataFrame) -> DataFrame:
    """Return the loans with a known outcome."""
    return loans.filter(F.col("defaulted").isin(0, 1))


def count_outcomes(loans: DataFrame, key: str) -> DataFrame:
    """Count closed loans and sum their principal by ``key``, ``loan_month`` and outcome."""
    return (
        filter_closed_loans(loans)
        .groupBy(key, month_start(F.col("opened_at")).alias("loan_month"), "defaulted")
        .agg(
            F.count("*").alias("loans"),
            F.sum(finite(F.col("principal"))).alias("principal"),
        )
    )


def count_scored_outcomes(
    loans: DataFrame, requests: DataFrame, model: RiskModel
) -> DataFrame:
    """Join outcome counts to each accepted request's score without shuffling request bodies."""
    scores = distinct_scores(requests, model).drop("customer_id", "received_at")
    return count_outcomes(loans, "request_id").join(scores, "request_id")


def evaluate_proxy_label(loans: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the confusion matrix of ``is_high_risk`` against defaults by origination month."""
    loan_count = F.col("loans")
    defaulted = F.col("defaulted")
    proxy_label = F.col("is_high_risk")
    monthly = (
        count_outcomes(loans, "customer_id")
        .join(labels, "customer_id", "left")
        .groupBy("loan_month")
        .agg(
            F.sum(loan_count).alias("loans"),
            null_to_zero(F.sum(F.when(proxy_label.isNull(), loan_count))).alias(
                "unlabelled"
            ),
            *confusion_aggregates(
                proxy_label == 1, loan_count * defaulted, loan_count * (1 - defaulted)
            ),
        )
    )
    return with_rates(monthly).drop("accuracy", "f1")


def defaults_by_band(outcomes: DataFrame) -> DataFrame:
    """Summarize predicted risk, observed defaults and principal by score band.

    ``outcomes`` is the output of ``count_scored_outcomes``.
    """
    loan_count = F.col("loans")
    defaulted = F.col("defaulted")
    return outcomes.groupBy(score_band(F.col("credit_score")).alias("score_band")).agg(
        F.sum(loan_count).alias("loans"),
        F.sum(loan_count * defaulted).alias("defaults"),
        (F.sum(loan_count * defaulted) / F.sum(loan_count)).alias("default_rate"),
        (F.sum(loan_count * F.col("risk_probability")) / F.sum(loan_count)).alias(
            "mean_probability"
        ),
        null_to_zero(F.sum("principal")).alias("principal_lent"),
        null_to_zero(F.sum(F.when(defaulted == 1, F.col("principal")))).alias(
            "principal_defaulted"
        ),
    )


def performance_by_month(outcomes: DataFrame) -> DataFrame:
    """Compute ROC AUC, the Kolmogorov-Smirnov statistic and the Brier score by origination month.

    ``outcomes`` is the output of ``count_scored_outcomes``. Probabilities are rounded to nine
    decimals so that floating-point noise doesn't break ties.
    """
    predictions = outcomes.select(
        "loan_month",
        "loans",
        F.col("defaulted").alias("actual"),
        F.round("risk_probability", 9).alias("probability"),
    )
    return evaluate(materialize(predictions), ["loan_month"], weight="loans").select(
        "loan_month",
        (F.col("positives") + F.col("negatives")).alias("loans"),
        F.col("positives").alias("defaults"),
        "roc_auc",
        "ks",
        "brier",
    )


def vintage_curves(loans: DataFrame) -> DataFrame:
    """Count cumulative defaults and repayments by vintage and calendar ``months_on_book``.

    Every curve runs to the last month in which any loan opened or closed, so that vintages can
    be compared at the same age. Outcomes without a closing date are never counted. Loans are
    pre-aggregated, so the window processes only a few rows per pair of opening and closing months.
    """
    loan_month = F.col("loan_month")
    closing_month = F.col("closing_month")
    loan_counts = loans.groupBy(
        month_start(F.col("opened_at")).alias("loan_month"),
        month_start(F.col("closed_at")).alias("closing_month"),
        "defaulted",
    ).count()
    latest_month = F.max(F.greatest(loan_month, closing_month)).over(
        Window.partitionBy()
    )
    ages = F.sequence(F.lit(0), calendar_months_between(loan_month, F.col("latest")))
    has_closed = closing_month <= F.add_months(loan_month, "months_on_book")
    outcome_counts = [
        null_to_zero(
            F.sum(F.when(has_closed & (F.col("defaulted") == outcome), F.col("count")))
        )
        for outcome in (1, 0)
    ]
    return (
        loan_counts.coalesce(1)
        .withColumn("latest", latest_month)
        .withColumn("months_on_book", F.explode(ages))
        .groupBy("loan_month", "months_on_book")
        .agg(F.sum("count"), *outcome_counts)
        .toDF("loan_month", "months_on_book", "loans", "defaults", "repaid")
        .withColumn("default_rate", F.col("defaults") / F.col("loans"))
    )


def false_positives_by_spending(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Count reliable borrowers flagged high risk by the proxy and the model, per spending decile.

    ``customers`` must have ``monetary``, ``is_high_risk`` and ``risk_probability``. A reliable
    borrower has repaid a loan and never defaulted. Customers with equal spend share a decile.
    """
    default_history = (
        filter_closed_loans(loans)
        .groupBy("customer_id")
        .agg(F.max("defaulted").alias("ever_defaulted"))
    )
    is_reliable = F.col("ever_defaulted").eqNullSafe(0).cast("int")
    count_columns = {
        "customers": F.lit(1),
        "reliable": is_reliable,
        "proxy_flagged": is_reliable * F.col("is_high_risk"),
        "model_flagged": is_reliable * predicted_class(F.col("risk_probability")),
    }
    with_counts = customers.join(default_history, "customer_id", "left").withColumns(
        count_columns
    )
    decile = F.expr("int(1 + 10 * customers_before div customers_total)")
    return (
        running_totals_by_value(
            materialize(with_counts.select("monetary", *count_columns)),
            [],
            "monetary",
            [*count_columns],
        )
        .groupBy(decile.alias("spend_decile"))
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumn("proxy_share", F.try_divide("proxy_flagged", "reliable"))
        .withColumn("model_share", F.try_divide("model_flagged", "reliable"))
    )


def evaluate_recency_rules(loans: DataFrame) -> DataFrame:
    """Evaluate each ``recency`` at opening as a minimum flagging threshold and mark the best one.

    ``separation`` is the true positive rate minus the false positive rate (Youden's J). The
    windows process at most one row per day of history.
    """
    by_recency = (
        filter_closed_loans(loans)
        .filter(F.col("recency").isNotNull())
        .groupBy(F.col("recency").alias("min_recency"))
        .agg(
            F.sum("defaulted").alias("bads"),
            F.sum(1 - F.col("defaulted")).alias("goods"),
        )
        .coalesce(1)
    )
    cumulative_window = Window.orderBy(F.desc("min_recency"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("bads").over(cumulative_window)
    fp = F.sum("goods").over(cumulative_window)
    bads = F.sum("bads").over(full_window)
    goods = F.sum("goods").over(full_window)
    rules = by_recency.select(
        "min_recency",
        *[
            count.alias(name)
            for name, count in zip(CONFUSION_COLUMNS, (tp, fp, bads - tp, goods - fp))
        ],
        (F.try_divide(tp, bads) - F.try_divide(fp, goods)).alias("separation"),
    )
    return rules.withColumn(
        "is_best", is_greatest([], "separation", F.col("min_recency"))
    )
