"""Ingest delivered CSV files, given as ``file_name, line_no, line_text`` with headers on line 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import index_of
from riskloom.functions.constants import string_array
from riskloom.functions.text import csv_fields, parse_field
from riskloom.operators.lookups import join_lookup
from riskloom.operators.projection import with_columns_evaluated_once
from riskloom.sources.schemas import CSV_HEADERS, FEATURE_INPUTS, TRANSACTION_SCHEMA
from riskloom.sources.stored_table import Outputs

REQUIRED_HEADERS = tuple(
    CSV_HEADERS[name] for name in ("transaction_id", *FEATURE_INPUTS)
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and set its ``outcome`` to ``accepted``, ``rejected`` or ``skipped``.

    Headers and empty lines are skipped. Accepted lines have typed transaction columns, mapped
    by name from their file's header. Rejected lines keep their ``line_text`` and get the first
    ``reason`` that applies: ``missing_column``, ``malformed_line``, ``missing_id`` or
    ``invalid_value``.
    """
    line_text = F.col("line_text")
    fields = F.col("_fields")
    raw_columns = {name: F.col(f"_{name}") for name in TRANSACTION_SCHEMA}
    extracted = with_columns_evaluated_once(
        _split_into_fields(lines),
        **{
            f"_{name}": F.expr(f"nullif({_field_sql(name)}, '')")
            for name in TRANSACTION_SCHEMA
        },
    )
    typed = with_columns_evaluated_once(
        extracted,
        **{
            name: parse_field(raw_columns[name], data_type)
            for name, data_type in TRANSACTION_SCHEMA.items()
        },
    )

    # "NaN" is the only non-empty string accepted as a missing double.
    invalid_value_sql = " OR ".join(
        f"({name} IS NULL AND _{name} != '{'NaN' if data_type == 'double' else ''}')"
        for name, data_type in TRANSACTION_SCHEMA.items()
        if data_type != "string"
    )
    is_record = F.expr("line_no > 1 AND line_text IS NOT NULL AND line_text != ''")
    reason = (
        F.when(~is_record, None)
        .when(F.isnull("_places"), "missing_column")
        .when(fields.isNull() | (F.size(fields) != F.col("_width")), "malformed_line")
        .when(raw_columns["transaction_id"].isNull(), "missing_id")
        .when(F.expr(invalid_value_sql), "invalid_value")
    )
    is_rejected = F.col("reason").isNotNull()
    outcome = (
        F.when(is_rejected, "rejected").when(is_record, "accepted").otherwise("skipped")
    )
    return typed.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        *TRANSACTION_SCHEMA,
        "reason",
        F.when(is_rejected, line_text).alias("line_text"),
        outcome.alias("outcome"),
    )


def extract_raw_field(lines: DataFrame, column: str) -> DataFrame:
    """Extract a column's ``field_text`` from well-formed records in files with a valid header."""
    is_well_formed = (F.col("line_no") > 1) & (F.size("_fields") == F.col("_width"))
    records = _split_into_fields(lines).filter(is_well_formed)
    return records.selectExpr(
        "file_name", "line_no", f"{_field_sql(column)} AS field_text"
    )


def select_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the accepted transactions with their source file name and line number."""
    return parsed.filter(F.col("outcome") == "accepted").select(
        "file_name", "line_no", *TRANSACTION_SCHEMA
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    rejected = parsed.filter(F.col("outcome") == "rejected")
    return rejected.select("file_name", "line_no", "reason", "line_text")


class Deliveries:
    """All ingested files, stored in one table partitioned by outcome.

    Accepted rows, quarantined lines and the record of loaded files are written in a single pass
    and one atomic commit, so an interrupted run can't leave them out of sync.
    """

    def __init__(self, outputs: Outputs):
        self._table = outputs.table("deliveries")

    @property
    def version(self) -> int:
        """The table version, which increases with every load that adds a new file."""
        return self._table.version

    def load(self, lines: DataFrame) -> None:
        """Parse and store the files that aren't loaded yet."""
        if self._table.exists:
            loaded_files = (
                self._table.read()
                .select("file_name", F.lit(True).alias("loaded"))
                .distinct()
            )
            with_load_status = join_lookup(
                lines, loaded_files, "file_name", ["line_no"]
            )
            lines = with_load_status.filter(F.col("loaded").isNull()).drop("loaded")
            if lines.isEmpty():
                return
        self._table.append(parse_lines(lines), partition_by=["outcome"])

    def accepted(self, after_version: int = 0) -> DataFrame:
        """Return the accepted transactions appended after ``after_version`` (all by default)."""
        return select_accepted_records(self._table.appended_after(after_version))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all loads."""
        return quarantined_lines(self._table.read())


def _split_into_fields(lines: DataFrame) -> DataFrame:
    with_layout = join_lookup(
        lines, _parse_header_layouts(lines), "file_name", ["line_no"]
    )
    return with_columns_evaluated_once(
        with_layout, _fields=csv_fields(F.col("line_text"))
    )


def _field_sql(column: str) -> str:
    return f"get(_fields, _places[{list(TRANSACTION_SCHEMA).index(column)}])"


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's field count and the index of each schema column (-1 if absent).

    Files that lack a required header are excluded.
    """
    header = csv_fields(F.regexp_replace("line_text", rf"\A{_BYTE_ORDER_MARK}", ""))
    names = F.col("names")
    indices = F.transform(
        string_array(CSV_HEADERS.values()), lambda name: index_of(names, name)
    )
    return (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", header.alias("names"))
        .filter(F.size(F.array_except(string_array(REQUIRED_HEADERS), names)) == 0)
        .select("file_name", F.size(names).alias("_width"), indices.alias("_places"))
    )
