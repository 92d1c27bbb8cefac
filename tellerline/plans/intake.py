"""Decoding and data quality reports for incoming producer messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.formats import FORMATS, MONEY_TYPES
from tellerline.functions import payloads
from tellerline.functions.columns import fingerprint, map_values
from tellerline.functions.money import total
from tellerline.functions.times import SECOND, span
from tellerline.operators.decoding import (
    decode_all_messages,
    decode_by_type,
    may_have_message_type,
    decode_messages,
    explode_payload_entries,
    decode_pending_messages,
)
from tellerline.operators.lookups import union_by_name
from tellerline.operators.ordered import SlicedOrdering, first_so_far, sum_so_far
from tellerline.sources.scratch import kept
from tellerline.sources.tables import Bank, Source

# Maps each decoded foreign key column to the table it references.
_REFERENCED_TABLES = {
    "payer_account": "accounts",
    "payee_account": "accounts",
    "card_num": "cards",
    "loan_id": "loans",
}


def decode_money_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Decode all complete transfer, card and loan messages into one typed table. Unparseable values become null."""
    return decode_messages(
        Bank(spark, source).stream_messages, *MONEY_TYPES, where="complete"
    ).select(
        *(
            "message_id",
            "message_type",
            "arrived_at",
            "payer_account",
            "payee_account",
            "card_num",
            "loan_id",
        ),
        *(
            "amount",
            "memo",
            "pin",
            "cvc1",
            "cvc2",
            "location_code",
            "time_stamp",
            "message_status",
        ),
    )


def daily_route_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, incomplete, already processed and pending messages per arrival day and route."""
    return (
        decode_all_messages(Bank(spark, source).stream_messages)
        .groupBy(F.to_date("arrived_at").alias("arrival_day"), "route")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("missing_keys") != "").alias("incomplete"),
            F.count_if(F.expr("complete AND NOT pending")).alias("already_processed"),
            F.count_if("pending").alias("pending"),
        )
    )


def missing_references(spark: SparkSession, source: Source) -> DataFrame:
    """Report foreign keys in pending messages that match no account, card or loan, grouped by field and missing id."""
    bank = Bank(spark, source)
    existing_keys = union_by_name(
        [
            bank.accounts.selectExpr("'accounts' AS target", "id"),
            bank.cards.selectExpr("'cards' AS target", "card_num AS id"),
            bank.loans.selectExpr("'loans' AS target", "id"),
        ]
    )
    foreign_keys = F.inline_outer(
        map_values(
            "message_type",
            {name: _foreign_key_references(name) for name in MONEY_TYPES},
        )
    )
    return (
        decode_pending_messages(bank.stream_messages, *MONEY_TYPES)
        .select("arrived_at", "amount", foreign_keys)
        .join(existing_keys, ["target", "id"], "left_anti")
        .groupBy("field_name", F.col("id").alias("missing_id"))
        .agg(
            F.count("*").alias("messages"),
            total("amount").alias("total_amount"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def message_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Count JSON value types per day, message type and field, to detect dropped fields, new fields and type changes."""
    value = F.col("value")
    group_keys = ["arrival_day", "message_type"]
    field_counts = kept(
        explode_payload_entries(Bank(spark, source).stream_messages)
        .groupBy(
            F.to_date("arrived_at").alias("arrival_day"),
            "message_type",
            F.col("key").alias("field_name"),
        )
        .agg(
            F.count("*").alias("n_present"),
            F.count_if(F.is_variant_null(value)).alias("n_null"),
            F.count_if(payloads.is_number(value)).alias("n_number"),
            F.count_if(payloads.is_string(value)).alias("n_string"),
        )
    )
    # Every message of a known type has a "type" field, so that field's count equals the message count.
    totals = field_counts.where("field_name = 'type'").select(
        *group_keys, F.col("n_present").alias("messages")
    )
    required_keys = map_values(
        "message_type", {name: F.lit(list(keys)) for name, keys in FORMATS.items()}
    )
    required_fields = totals.select(
        *group_keys,
        F.explode(required_keys).alias("field_name"),
        F.lit(True).alias("required"),
    )
    return (
        field_counts.where("field_name <> 'type'")
        .join(required_fields, [*group_keys, "field_name"], "full")
        .join(totals, group_keys)
        .fillna(0)
        .selectExpr(
            *group_keys,
            "field_name",
            "required IS TRUE AS is_required",
            "messages - n_present AS n_absent",
            *("n_null", "n_number", "n_string"),
            "n_present - n_null - n_number - n_string AS n_other",
        )
    )


def producer_retry_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Find pending money messages that duplicate an earlier payload under another id and would be charged twice.

    Identical payloads decode identically, so duplicates are detected first and only those are parsed.
    """
    deliveries = Bank(spark, source).stream_messages.where(
        may_have_message_type(*MONEY_TYPES)
    )
    ordering = SlicedOrdering(
        deliveries, [fingerprint("payload")], ["arrived_at", "message_id"]
    )
    duplicates = ordering.annotate(
        deliveries.select("message_id", "arrived_at", "payload").distinct(),
        attempt=sum_so_far(F.lit(1)),
        original_message_id=first_so_far("message_id"),
        first_arrival=first_so_far("arrived_at"),
    ).where("attempt > 1")
    delay = (span("first_arrival", "arrived_at") / SECOND).alias("delay_seconds")
    return (
        decode_by_type(duplicates, *MONEY_TYPES)
        .where("pending")
        .select(
            "message_id",
            "message_type",
            "original_message_id",
            "attempt",
            delay,
            "amount",
        )
    )


def _foreign_key_references(message_type: str) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(key).alias("field_name"),
                F.lit(_REFERENCED_TABLES[column]).alias("target"),
                F.col(column).alias("id"),
            )
            for key, (column, _) in FORMATS[message_type].items()
            if column in _REFERENCED_TABLES
        )
    )
