"""Payment ingestion jobs: load delivered files, merge corrections and check data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.current_payments import CurrentPayments
from riskloom.operators.deliveries import Deliveries, parse_lines, quarantined_lines
from riskloom.operators.quality import find_violations, count_violations
from riskloom.sources.csv_files import read_csv_lines
from riskloom.sources.stored_table import Outputs
from riskloom.sources.tables import TableFiles, read_payment_lines, read_table


def ingest_payment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load delivered CSV files into a typed table and quarantine invalid lines.

    Columns are mapped using each file's header. Files are read from ``csv_dir`` if given,
    otherwise from ``payment_lines``. Previously loaded files are skipped.
    """
    deliveries = Deliveries(Outputs(spark, output_dir))
    deliveries.load(_read_delivered_lines(spark, data_dir, csv_dir))
    return deliveries.accepted().drop("line_no")


def rejected_payment_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Publish invalid lines with their rejection reasons so the sender can correct them."""
    rejected = quarantined_lines(
        parse_lines(_read_delivered_lines(spark, data_dir, csv_dir))
    )
    return Outputs(spark, output_dir).publish("quarantined_lines", rejected)


def merge_payment_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert deliveries into a stored copy of payments, keeping the latest row per transaction."""
    return sync_payments(Outputs(spark, output_dir), data_dir, csv_dir).read()


def payment_rule_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish data dictionary rule violations per transaction, along with counts per rule."""
    outputs = Outputs(spark, output_dir)
    payments = read_table(spark, data_dir, "payments")
    violations = outputs.publish("rule_findings", find_violations(payments))
    outputs.publish("rule_counts", count_violations(violations))
    return violations


def sync_payments(
    outputs: Outputs, data_dir: str, csv_dir: str | None = None
) -> CurrentPayments:
    """Load and merge new deliveries. Each step skips work completed by a previous run."""
    deliveries = Deliveries(outputs)
    deliveries.load(_read_delivered_lines(outputs.spark, data_dir, csv_dir))
    current_payments = CurrentPayments(outputs)
    current_payments.merge_loads(TableFiles(outputs.spark, data_dir, "payments"))
    current_payments.merge_deliveries(deliveries)
    return current_payments


def _read_delivered_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    return (
        read_csv_lines(spark, csv_dir)
        if csv_dir
        else read_payment_lines(spark, data_dir)
    )
