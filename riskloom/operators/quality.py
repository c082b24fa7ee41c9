"""Data quality checks that validate loaded payments against the data dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite
from riskloom.operators.features import mode_sort_key
from riskloom.operators.lookups import join_lookup
from riskloom.sources.workspace import materialize

# Maps each rule name to its (determinant, dependent) columns.
FUNCTIONAL_DEPENDENCIES = {
    "account_conflict": ("account_id", "customer_id"),
    "category_conflict": ("product_id", "product_category"),
}


def row_rules() -> dict[str, Column]:
    """Return the row-level rules as conditions that are true on violation."""
    amount = finite(F.col("amount"))
    abs_value = finite(F.col("abs_value"))
    return {
        "missing_customer": F.col("customer_id").isNull(),
        "missing_amount": amount.isNull(),
        "missing_time": F.col("transaction_start_time").isNull(),
        "value_mismatch": abs_value != F.abs(amount),
        "bad_fraud_flag": ~F.col("fraud_result").isin(0, 1),
    }


def find_violations(payments: DataFrame) -> DataFrame:
    """Return one row per transaction and violated rule; ``copies`` counts the rows with its id.

    A conflict is a value that differs from the mode across the transactions of that account or
    product. Ties for the mode resolve to the smallest value.
    """
    flags = row_rules()
    dependency_columns = [
        column for pair in FUNCTIONAL_DEPENDENCIES.values() for column in pair
    ]
    transactions = materialize(
        payments.withColumns(flags)
        .groupBy("transaction_id", *dependency_columns, *flags)
        .agg(F.count("*").alias("copies"))
    )

    conditions = {"repeated_id": F.col("copies") > 1} | {
        rule: F.col(rule) for rule in flags
    }
    joined = transactions
    for rule, (key_col, value_col) in FUNCTIONAL_DEPENDENCIES.items():
        modes = materialize(_find_conflicting_keys(transactions, key_col, value_col))
        joined = join_lookup(joined, modes, key_col, ["transaction_id"])
        conditions[rule] = F.col(value_col) != F.col(f"usual_{value_col}")

    rule_names = F.array(
        *[F.when(condition, rule) for rule, condition in conditions.items()]
    )
    violations = joined.select(
        "transaction_id", F.explode(rule_names).alias("rule_name"), "copies"
    )
    return violations.filter(F.col("rule_name").isNotNull())


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violating transactions and rows per rule. Rules without violations are omitted."""
    return violations.groupBy("rule_name").agg(
        F.count("*").alias("transactions"), F.sum("copies").alias("rows")
    )


def _find_conflicting_keys(
    transactions: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the mode of each key with multiple distinct values; only these keys can conflict."""
    return (
        transactions.dropna(subset=[key_col, value_col])
        .groupBy(key_col, value_col)
        .count()
        .groupBy(key_col)
        .agg(
            F.min(mode_sort_key(F.col(value_col), F.col("count")))["value"].alias(
                f"usual_{value_col}"
            ),
            F.count("*").alias("values"),
        )
        .filter(F.col("values") > 1)
        .drop("values")
    )
