"""Month-start snapshots of open loans, grouped by the borrower's credit score as of that date.

Loans and requests are both pre-aggregated to one row per customer and date before the join, so
high-volume customers do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite, null_to_zero
from riskloom.functions.scores import score_band
from riskloom.functions.times import month_start

# Band for borrowers with no score as of the report date.
UNSCORED_BAND = -1


def open_book_by_band(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate loans, borrowers, exposure and expected defaults by report date and score band."""
    as_of_condition = F.expr(
        "customer_id = scored_customer AND valid_from <= report_date"
        " AND (report_date < valid_until OR valid_until IS NULL)"
    )
    band = F.coalesce(score_band(F.col("credit_score")), F.lit(UNSCORED_BAND)).alias(
        "score_band"
    )
    probability = F.col("risk_probability")
    return (
        _open_loans_by_customer(loans)
        .join(_get_effective_scores(scores), as_of_condition, "left")
        .groupBy("report_date", band)
        .agg(
            F.sum("loans").alias("loans"),
            F.count("*").alias("borrowers"),
            F.sum("principal").alias("exposure"),
            F.sum(probability * F.col("loans")).alias("expected_defaults"),
            F.sum(probability * F.col("principal")).alias("expected_default_principal"),
        )
    )


def _next_report_date(timestamp_col: str) -> Column:
    return F.add_months(month_start(F.col(timestamp_col)), 1)


def _open_loans_by_customer(loans: DataFrame) -> DataFrame:
    """Aggregate loans per customer and report date where ``opened_at < report_date <= closed_at``.

    Loans that ended at an unknown time are excluded. The last report follows the latest opening.
    """
    last_report_date = loans.agg(F.max(_next_report_date("opened_at"))).scalar()
    return (
        loans.filter("closed_at IS NOT NULL OR defaulted IS NULL")
        .withColumn("first", _next_report_date("opened_at"))
        .withColumn("last", F.least(month_start(F.col("closed_at")), last_report_date))
        .filter("first <= last")
        .withColumn(
            "report_date", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)"))
        )
        .groupBy("customer_id", "report_date")
        .agg(
            F.count("*").alias("loans"),
            null_to_zero(F.sum(finite(F.col("principal")))).alias("principal"),
        )
    )


def _get_effective_scores(scores: DataFrame) -> DataFrame:
    """Return each customer's latest score per month, valid until a later month supersedes it."""
    request = F.struct("received_at", "request_id", "risk_probability", "credit_score")
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        scores.groupBy(
            "customer_id", _next_report_date("received_at").alias("valid_from")
        )
        .agg(F.max(request).alias("last"))
        .select(
            F.col("customer_id").alias("scored_customer"),
            "valid_from",
            F.lead("valid_from").over(customer_window).alias("valid_until"),
            "last.risk_probability",
            "last.credit_score",
        )
    )
