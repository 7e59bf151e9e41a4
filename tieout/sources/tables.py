"""Schemas and reader for the warehouse tables, each stored as NAME.parquet in one directory."""

from pyspark.sql import DataFrame, SparkSession

from tieout.domain import AMOUNT_TYPE, FEED, LEDGER, InputLayout, to_ddl


def raw_schema(layout: InputLayout) -> str:
    """Return the DDL schema of a raw input: string columns plus a `received_at` timestamp."""
    return to_ddl(
        dict.fromkeys(layout.columns, "string") | {"received_at": "timestamp_ntz"}
    )


SCHEMAS = {
    "ledger_entries": raw_schema(LEDGER),
    "bank_records": raw_schema(FEED),
    "deliveries": (
        "delivery_id bigint, branch string, received_at timestamp_ntz,"
        " ledger_csv string, external_csv string"
    ),
    "journals": f"journal_id bigint, txn_id string, legs array<struct<{to_ddl(LEDGER.fields)}>>",
    "payments": (
        f"txn_id string, date date, amount {AMOUNT_TYPE},"
        " debit_account string, credit_account string"
    ),
    "break_reviews": (
        "review_id bigint, txn_id string, reviewed_at timestamp_ntz, written_off boolean"
    ),
    "match_reviews": (
        "review_id bigint, record_id string, txn_id string,"
        " reviewed_at timestamp_ntz, accepted boolean"
    ),
    "bank_statements": (
        "statement_id bigint, link string, currency string, date date,"
        f" opening_balance {AMOUNT_TYPE}, closing_balance {AMOUNT_TYPE}, received_at timestamp_ntz"
    ),
    "gl_accounts": (
        "code string, title string, parent_code string, account_type string, holder string"
    ),
    "fx_rates": "currency string, rate_date date, usd_rate decimal(12,6)",
}


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{warehouse_dir}/{name}.parquet")
