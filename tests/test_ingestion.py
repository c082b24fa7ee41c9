import math
from pathlib import Path

import pytest

from riskloom.operators.deliveries import Deliveries
from riskloom.plans import ingestion, ingestion_sql
from riskloom.sources.stored_table import Outputs
from tests.support import (
    add_file,
    add_payments,
    assert_matches_sql,
    at,
    collect_by_key,
    make_payment,
    stopping_before_commit,
)

HEADER = (
    "TransactionId,CustomerId,Amount,TransactionStartTime,ProductCategory,ChannelId"
)


def add_payment_lines(data_dir, file_name, *lines, first_line=1):
    numbered_lines = enumerate(lines, first_line)
    rows = [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]
    add_file(data_dir, "payment_lines", rows)


def record(transaction_id, amount):
    return f"{transaction_id},1,{amount},2024-11-01,rides,web"


def test_rejected_lines_report_first_matching_reason(spark, data_dir):
    # Synthetic test data: these lines are intentionally corrupt.
    reasons = {
        '1,1,5,2024-11-01,ri"des,web': "malformed_line",
        '1,1,5,2024-11-01,"rides,web': "malformed_line",
        "1,1,5,2024-11-01,rides": "malformed_line",
        ",1,5,2024-11-01,rides,web,": "malformed_line",
        " ": "malformed_line",
        '"",1,five,2024-11-01,rides,web': "missing_id",
        "9223372036854775808,1,5,2024-11-01,rides,web": "invalid_value",
        "1,NaN,5,2024-11-01,rides,web": "invalid_value",
        "1,1,1e999,2024-11-01,rides,web": "invalid_value",
        "1,1,5,2024-11-31,rides,web": "invalid_value",
        HEADER: "invalid_value",
    }
    add_payment_lines(data_dir, "a.csv", HEADER, *reasons, "", None, record(2, 5))
    add_payment_lines(data_dir, "lower_case.csv", HEADER.lower(), record(3, 5))
    add_payment_lines(data_dir, "null_header.csv", None, record(4, 5))
    add_payment_lines(data_dir, "no_header.csv", record(5, 5), "", first_line=2)
    expected = reasons | {record(n, 5): "missing_column" for n in (3, 4, 5)}
    rejected = collect_by_key(
        ingestion.rejected_payment_lines(spark, data_dir), "line_text"
    )
    assert {text: row.reason for text, row in rejected.items()} == expected


@pytest.mark.parametrize("headers_fit_in_memory", [True, False])
def test_maps_columns_using_per_file_headers(
    spark, data_dir, request, headers_fit_in_memory
):
    if not headers_fit_in_memory:
        request.getfixturevalue("nothing_is_small")
    bom_header = f"\N{BYTE ORDER MARK}{HEADER},Amount,Remark"
    add_payment_lines(data_dir, "a.csv", bom_header, '1,,NaN,,"a, ""b""", ,7,x')
    quoted_header = ",".join(
        f'"{name}"' for name in ["Value", *reversed(HEADER.split(","))]
    )
    add_payment_lines(
        data_dir,
        "b.csv",
        quoted_header,
        '"3","","c","2024-11-02T09:17:11+03:00","-3","8","2"',
    )
    add_payment_lines(data_dir, "header_only.csv", HEADER)
    rows = collect_by_key(
        ingestion.ingest_payment_files(spark, data_dir), "transaction_id"
    )
    non_null = {
        key: [value for value in row if value is not None] for key, row in rows.items()
    }
    assert non_null == {
        1: ["a.csv", 1, 'a, "b"', " "],
        2: ["b.csv", 2, 8, "c", -3.0, 3.0, at("2024-11-02 09:17:11")],
    }


def test_ingests_csv_files_exactly_once_across_crashes_and_reruns(
    spark, data_dir, output_dir
):
    def ingest():
        ingested_df = ingestion.ingest_payment_files(
            spark, "", output_dir, csv_dir=data_dir
        )
        return sorted(row.transaction_id for row in ingested_df.collect())

    Path(data_dir, "a.csv").write_text(
        "\r\n".join([HEADER, record(1, 5), record(1, 5), "cut"])
    )
    assert ingest() == [1, 1]
    Path(data_dir, "b.csv").write_text("\n".join([HEADER, record(2, 5)]))
    with stopping_before_commit(1):
        ingest()
    assert ingest() == ingest() == [1, 1, 2]
    rejected_df = Deliveries(Outputs(spark, output_dir)).quarantine()
    assert [tuple(row) for row in rejected_df.collect()] == [
        ("a.csv", 4, "malformed_line", "cut")
    ]


def test_out_of_order_incremental_merge_matches_full_merge(spark, data_dir, output_dir):
    def merge_and_compare():
        merged_df = ingestion.merge_payment_deliveries(spark, data_dir, output_dir)
        assert_matches_sql(merged_df, ingestion_sql.MERGED_PAYMENTS, data_dir)
        return {
            row.transaction_id: (row.merge_action, row.amount)
            for row in merged_df.collect()
        }

    def get_target_table():
        return Outputs(spark, output_dir).table("current_payments")

    add_payments(
        data_dir, [make_payment(1, transaction_id=n, batch_id=9) for n in (1, 1, 2)]
    )
    add_payment_lines(
        data_dir,
        "b.csv",
        HEADER,
        record(2, 20),
        record(2, ""),
        record(3, 30),
        record(4, 40),
    )
    initial = merge_and_compare()
    assert initial == {
        1: ("kept", 1),
        2: ("replaced", None),
        3: ("inserted", 30),
        4: ("inserted", 40),
    }

    add_payment_lines(data_dir, "a.csv", HEADER, record(3, 29), record(1, "unreadable"))
    add_payment_lines(data_dir, "c.csv", HEADER, record(4, 41))
    with stopping_before_commit(2):
        merge_and_compare()
    assert collect_by_key(get_target_table().read(), "transaction_id")[4].amount == 40
    assert merge_and_compare() == initial | {4: ("inserted", 41)}

    add_payments(
        data_dir, [make_payment(1, time="2024-12-01", transaction_id=n) for n in (3, 5)]
    )
    assert merge_and_compare() == initial | {
        3: ("replaced", 30),
        4: ("inserted", 41),
        5: ("kept", 1),
    }

    # Add a second file for the latest load, including a duplicate of an existing row.
    duplicate = make_payment(1, transaction_id=1, batch_id=9)
    add_payments(
        data_dir, [duplicate, make_payment(3, time="2024-12-01", transaction_id=6)]
    )
    assert merge_and_compare()[6] == ("kept", 1)
    version = get_target_table().version
    merge_and_compare()
    assert get_target_table().version == version


def test_detects_rule_violations_without_broadcast(
    spark, data_dir, output_dir, nothing_is_small
):
    add_payments(
        data_dir,
        [
            *[make_payment(8, account_id=1, transaction_id=1)] * 3,
            make_payment(
                7, account_id=1, product_id="p", category="b", transaction_id=2
            ),
            make_payment(
                None, account_id=1, product_id="p", category="B", transaction_id=3
            ),
            make_payment(
                9, math.nan, None, abs_value=2.0, fraud_result=-1, transaction_id=4
            ),
            make_payment(9, -2.0, abs_value=2.5, fraud_result=1, transaction_id=5),
            make_payment(
                9,
                -2.0,
                abs_value=math.inf,
                product_id="p",
                category=None,
                transaction_id=6,
            ),
        ],
    )
    assert sorted(
        ingestion.payment_rule_checks(spark, data_dir, output_dir).collect()
    ) == [
        (1, "account_conflict", 3),
        (1, "repeated_id", 3),
        (2, "category_conflict", 1),
        (3, "missing_customer", 1),
        (4, "bad_fraud_flag", 1),
        (4, "missing_amount", 1),
        (4, "missing_time", 1),
        (5, "value_mismatch", 1),
    ]
    counts = collect_by_key(
        Outputs(spark, output_dir).table("rule_counts").read(), "rule_name"
    )
    assert counts["repeated_id"][1:] == (1, 3)
