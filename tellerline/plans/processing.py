"""Batch jobs that process a message backlog in full, by message type, or as a dry run.

Jobs that take an ``output`` commit their tables there (see ``Books``) and return its journal. Reruns
with the same ``output`` are incremental and process only new messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.formats import (
    CARD_PAYMENT,
    LOAN_PAYMENT,
    MESSAGE_TYPES,
    QUOTE,
    TRANSFER,
)
from tellerline.functions import fraud
from tellerline.functions.columns import all_not_null
from tellerline.functions.money import available_funds, total
from tellerline.ledger.books import Books
from tellerline.ledger.judging import check_cards, judge_as_stored
from tellerline.ledger.records import RECORDED_FIELDS
from tellerline.operators.decoding import (
    decode_all_messages,
    decode_messages,
    decode_pending_messages,
)
from tellerline.operators.incremental import Batch
from tellerline.operators.lookups import join_lookup
from tellerline.operators.velocity import (
    spends_from_transactions,
    with_spending_on_arrival,
)
from tellerline.settings import FraudSettings
from tellerline.sources.scratch import ScratchFolder
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import accepted, declined

_VERDICT_COLUMNS = ("message_id", "outcome", "status")


def process_transfers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate transfers in stream order against running balances, update the balances and record each transfer."""
    return _process_backlog(spark, source, output, TRANSFER).selectExpr(
        *_VERDICT_COLUMNS, *RECORDED_FIELDS[TRANSFER]
    )


def process_loan_payments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate loan payments in stream order against running balances, apply them to the loans and record each one."""
    return _process_backlog(spark, source, output, LOAN_PAYMENT).selectExpr(
        *_VERDICT_COLUMNS, *RECORDED_FIELDS[LOAN_PAYMENT]
    )


def process_stock_quotes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate, repair and record quotes, and archive every quote message."""
    return _process_backlog(spark, source, output, QUOTE).selectExpr(
        *_VERDICT_COLUMNS, *RECORDED_FIELDS[QUOTE]
    )


def process_card_payments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: FraudSettings = FraudSettings(),
) -> DataFrame:
    """Authorise and settle card payments in stream order; on suspected fraud, freeze the account and alert its owner."""
    return _process_backlog(
        spark, source, output, CARD_PAYMENT, settings=settings
    ).selectExpr(
        *_VERDICT_COLUMNS,
        "fraud_score",
        "card_num",
        "payee_account AS merchant_account_id",
        "amount AS transfer_value",
        "time_stamp",
    )


def backlog_outcome_reasons(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: FraudSettings = FraudSettings(),
) -> DataFrame:
    """Process the full backlog as one batch and aggregate counts and amounts by type, outcome, status and reason."""
    return (
        _process_backlog(spark, source, output, *MESSAGE_TYPES, settings=settings)
        .groupBy("message_type", "outcome", "status", "reason")
        .agg(F.count("*").alias("messages"), total("amount").alias("total_amount"))
    )


def check_card_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Run the card checks that precede fraud scoring against the current table snapshot."""
    bank = Bank(spark, source)
    outcome = (
        F.when(accepted(), "passed")
        .when(declined(), "declined")
        .otherwise(F.col("outcome"))
    )
    return check_cards(
        decode_messages(bank.stream_messages, CARD_PAYMENT), bank
    ).select(
        "message_id",
        outcome.alias("outcome"),
        F.when(declined(), F.col("status")).alias("status"),
    )


def score_card_fraud(
    spark: SparkSession, source: Source, settings: FraudSettings = FraudSettings()
) -> DataFrame:
    """Score all scorable pending card payments using stored balances, regardless of the other checks."""
    return (
        _get_scorable_payments(Bank(spark, source))
        .select(
            "message_id",
            fraud.base_score(settings).alias("base_score"),
            fraud.velocity_risk(settings).alias("velocity"),
        )
        .withColumn("fraud_score", F.col("base_score") + F.col("velocity"))
        .withColumn("flagged", F.col("fraud_score") > settings.fraud_threshold)
    )


def explain_fraud_scores(
    spark: SparkSession, source: Source, settings: FraudSettings = FraudSettings()
) -> DataFrame:
    """Split each ``score_card_fraud`` score into its four components and identify the largest, to explain a freeze."""
    components = {
        "code_risk": fraud.code_risk(settings),
        "amount_risk": fraud.amount_risk(settings),
        "location_risk": fraud.location_risk(settings),
        "velocity_risk": fraud.velocity_risk(settings),
    }
    top_component = F.greatest(
        *(
            F.struct(F.col(name).alias("risk"), F.lit(name).alias("part"))
            for name in components
        )
    )
    return (
        _get_scorable_payments(Bank(spark, source))
        .withColumns(components)
        .select(
            "message_id",
            *components,
            fraud.is_spot_checked(settings).alias("spot_checked"),
            fraud.fraud_score(settings).alias("fraud_score"),
            top_component["part"].alias("main_risk"),
        )
    )


def snapshot_dry_run(
    spark: SparkSession, source: Source, settings: FraudSettings = FraudSettings()
) -> DataFrame:
    """Evaluate every backlog message against the stored tables without updating balances or freezing accounts."""
    bank = Bank(spark, source)
    unused_columns = ("memo", "company_name", "volatility", "percent_change")
    batch = Batch.of(
        decode_all_messages(bank.stream_messages).drop(*unused_columns),
        ScratchFolder(spark, "preview"),
    )
    outcomes = judge_as_stored(
        batch, bank, spends_from_transactions(bank.card_transactions), settings
    )
    return outcomes.select("message_id", "message_type", "outcome", "status")


def _process_backlog(
    spark: SparkSession,
    source: Source,
    output: str | None,
    *types: str,
    settings: FraudSettings = FraudSettings()
) -> DataFrame:
    ledger = Books(spark, source, output, settings, types)
    ledger.handle(ledger.opening.stream_messages)
    return ledger.read()


def _get_scorable_payments(bank: Bank) -> DataFrame:
    """Return pending card payments enriched with card spending and account ``funds``, where ``funds`` is non-zero."""
    pending = decode_pending_messages(bank.stream_messages, CARD_PAYMENT).select(
        "message_id",
        "arrived_at",
        "card_num",
        "amount",
        "time_stamp",
        "cvc1",
        "cvc2",
        "location_code",
    )
    batch = Batch.of(pending, ScratchFolder(bank.spark, "scoring"))
    payments = batch.messages.where(all_not_null("card_num", "amount"))
    payments = with_spending_on_arrival(
        payments, payments, spends_from_transactions(bank.card_transactions), batch
    )
    cards = join_lookup(
        bank.cards, "accounts_id", bank.accounts, funds=available_funds()
    )
    return join_lookup(payments, "card_num", cards, "card_num", funds="funds").where(
        "funds <> 0"
    )
