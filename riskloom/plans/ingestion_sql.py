"""DuckDB reference queries for the ingestion jobs."""

from riskloom.sources.schemas import CSV_HEADERS, TRANSACTION_SCHEMA

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_TYPE_PATTERNS = {
    "bigint": r"([+-]?\d+)",
    "int": r"([+-]?\d+)",
    "double": r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)",
    "timestamp_ntz": (
        r"(\d{4}-\d\d-\d\d(?:$|[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?))"
        r"(?:Z|[+-]\d\d:\d\d)?"
    ),
}
_COLUMNS = ", ".join(TRANSACTION_SCHEMA)


def field_text_sql(column: str) -> str:
    """Return SQL for a column's raw text in ``DELIVERED_RECORDS``, null if missing or empty."""
    return f"nullif(fields[list_position(header, '{CSV_HEADERS[column]}')], '')"


def typed_value_sql(column: str) -> str:
    """Return SQL that casts a column's raw text to its schema type, null if invalid."""
    data_type = TRANSACTION_SCHEMA[column]
    if data_type == "string":
        return field_text_sql(column)
    matched = (
        f"regexp_extract({field_text_sql(column)}, '^{_TYPE_PATTERNS[data_type]}$', 1)"
    )
    value = f"TRY_CAST({matched} AS {data_type.removesuffix('_ntz')})"
    return (
        f"CASE WHEN isfinite({value}) THEN {value} END"
        if data_type == "double"
        else value
    )


_HAS_INVALID_VALUE = " OR ".join(
    f"({name} IS NULL AND {field_text_sql(name)} <> '{'NaN' if data_type == 'double' else ''}')"
    for name, data_type in TRANSACTION_SCHEMA.items()
)

DELIVERED_RECORDS = f"""
WITH plain AS (
    SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^' || chr(65279), '')
                   ELSE line_text END AS content
    FROM payment_lines),
split AS (
    SELECT *, CASE WHEN regexp_full_match(content, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || content, ',({_FIELD_PATTERN})', 1)] END AS fields
    FROM plain)
SELECT r.file_name, r.line_no, r.line_text, r.fields, h.fields AS header
FROM split r LEFT JOIN split h ON h.file_name = r.file_name AND h.line_no = 1
WHERE r.line_no > 1 AND r.line_text <> ''
"""

HAS_REQUIRED_HEADERS = """coalesce(list_has_all(header, ['TransactionId', 'CustomerId',
    'ProductCategory', 'ChannelId', 'Amount', 'TransactionStartTime']), false)"""

_VALIDATED_RECORDS = f"""
SELECT *, CASE WHEN NOT {HAS_REQUIRED_HEADERS} THEN 'missing_column'
               WHEN len(fields) IS DISTINCT FROM len(header) THEN 'malformed_line'
               WHEN {field_text_sql("transaction_id")} IS NULL THEN 'missing_id'
               WHEN {_HAS_INVALID_VALUE} THEN 'invalid_value' END AS reason
FROM (SELECT *, {", ".join(f"{typed_value_sql(name)} AS {name}" for name in TRANSACTION_SCHEMA)}
      FROM ({DELIVERED_RECORDS}))
"""

INGESTED_PAYMENTS = (
    f"SELECT file_name, {_COLUMNS} FROM ({_VALIDATED_RECORDS}) WHERE reason IS NULL"
)

REJECTED_LINES = f"""
SELECT file_name, line_no, reason, line_text FROM ({_VALIDATED_RECORDS}) WHERE reason IS NOT NULL
"""

MERGED_PAYMENTS = f"""
WITH changes AS (
    SELECT * FROM ({_VALIDATED_RECORDS}) WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT {_COLUMNS},
       CASE WHEN transaction_id IN (SELECT transaction_id FROM payments) THEN 'replaced'
            ELSE 'inserted' END AS merge_action,
       file_name
FROM changes
UNION ALL
SELECT DISTINCT {_COLUMNS}, 'kept', NULL FROM payments ANTI JOIN changes USING (transaction_id)
"""

RULE_VIOLATIONS = """
WITH once AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM payments),
owners AS (
    SELECT account_id, customer_id AS usual_customer FROM once WHERE customer_id IS NOT NULL
    GROUP BY account_id, customer_id
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, customer_id) = 1),
categories AS (
    SELECT product_id, product_category AS usual_category FROM once
    WHERE product_category IS NOT NULL
    GROUP BY product_id, product_category
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY count(*) DESC, product_category) = 1),
checked AS (
    SELECT transaction_id, unnest([
        CASE WHEN copies > 1 THEN 'repeated_id' END,
        CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
        CASE WHEN amount IS NULL OR NOT isfinite(amount) THEN 'missing_amount' END,
        CASE WHEN transaction_start_time IS NULL THEN 'missing_time' END,
        CASE WHEN isfinite(amount) AND isfinite(abs_value) AND abs_value <> abs(amount)
             THEN 'value_mismatch' END,
        CASE WHEN fraud_result NOT IN (0, 1) THEN 'bad_fraud_flag' END,
        CASE WHEN customer_id <> usual_customer THEN 'account_conflict' END,
        CASE WHEN product_category <> usual_category THEN 'category_conflict' END
    ]) AS rule_name, copies
    FROM once LEFT JOIN owners USING (account_id) LEFT JOIN categories USING (product_id))
SELECT * FROM checked WHERE rule_name IS NOT NULL
"""
