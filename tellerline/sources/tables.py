"""The bank's tables and their declared schemas."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tellerline.session import prepare

SCHEMAS = {
    "stream_messages": "message_id BIGINT, arrived_at TIMESTAMP, partition_key STRING, payload STRING",
    "failover_items": "item_key BIGINT, payload STRING",
    "bank_users": "id BIGINT, first_name STRING, last_name STRING, email STRING",
    "accounts": (
        "id BIGINT, users_id BIGINT, account_type STRING, balance DECIMAL(18,2), payment_due DECIMAL(18,2), "
        "due_date TIMESTAMP, credit_limit DECIMAL(18,2), debt_interest DOUBLE, active BOOLEAN, approved BOOLEAN, "
        "confirmed BOOLEAN"
    ),
    "cards": "card_num BIGINT, accounts_id BIGINT, pin INT, cvc1 INT, cvc2 INT, exp_date TIMESTAMP",
    "loans": (
        "id BIGINT, users_id BIGINT, balance DECIMAL(18,2), interest_rate DOUBLE, due_date TIMESTAMP, "
        "payment_due DECIMAL(18,2), loan_type STRING, monthly_payment DECIMAL(18,2), active BOOLEAN, "
        "approved BOOLEAN, confirmed BOOLEAN"
    ),
    "transfers": (
        "id BIGINT, origin_account BIGINT, destination_account BIGINT, memo STRING, transfer_value DECIMAL(18,2), "
        "time_stamp TIMESTAMP, status INT"
    ),
    "card_transactions": (
        "id BIGINT, card_num BIGINT, merchant_account_id BIGINT, memo STRING, transfer_value DECIMAL(18,2), "
        "pin INT, cvc1 INT, cvc2 INT, location_code STRING, time_stamp TIMESTAMP, status INT"
    ),
    "loan_payments": (
        "id BIGINT, loan_id BIGINT, account_id BIGINT, amount DECIMAL(18,2), date_time TIMESTAMP, status INT"
    ),
    "stocks": (
        "id BIGINT, ticker STRING, company_name STRING, price DOUBLE, market_cap DOUBLE, volume DOUBLE, "
        "high DOUBLE, low DOUBLE, time_stamp TIMESTAMP, status INT"
    ),
    "fraud_labels": "card_transaction_id BIGINT, is_fraud BOOLEAN",
}

# A directory containing <table>.parquet for each table, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]


def get_primary_key(table: str) -> str:
    """Return the primary key column of a dimension or fact table."""
    return "card_num" if table == "cards" else "id"


class Bank:
    """Exposes a source's tables as attributes, e.g. ``Bank(spark, path).accounts``."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = prepare(spark)
        self.source = source
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def account_count(self) -> int:
        return self.accounts.count()

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(f"the bank has no table {table!r}")
        if isinstance(self.source, Mapping):
            return self.source[table]
        if table not in self._opened:
            self._opened[table] = self.spark.read.schema(SCHEMAS[table]).parquet(
                f"{self.source}/{table}.parquet"
            )
        return self._opened[table]
