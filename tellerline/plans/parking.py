"""Quarantine unprocessable messages as dead letters, and triage and resubmit earlier failover items."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.formats import CARD_PAYMENT, LOAN_PAYMENT, MONEY_TYPES, QUOTE, TRANSFER
from tellerline.functions.columns import first_match
from tellerline.functions.times import epoch_micros, instant
from tellerline.ledger.books import Books
from tellerline.ledger.dead_letters import (
    ARCHIVE,
    DEAD_LETTERS,
    dead_letters,
    with_payload,
)
from tellerline.ledger.parties import with_parties
from tellerline.ledger.rules import FAILED, has_outcome, unreadable
from tellerline.operators.decoding import decode_all_messages, decode, has_message_type
from tellerline.operators.incremental import Batch, MessageJob
from tellerline.operators.lookups import union_by_name
from tellerline.operators.ordered import SlicedOrdering, sum_so_far
from tellerline.settings import DEFAULT_AS_OF, FraudSettings
from tellerline.sources.scratch import ScratchFolder, kept
from tellerline.sources.table_store import TableChange, TableStore, Transaction
from tellerline.sources.tables import Bank, Source

REPLAY = "replay"

_REPLAY_NUMBERS_TABLE = "replay_numbers"
_PARTY_IDS = ("payer_account", "payee_account", "card_num")
_UNKNOWN_PARTY = "payer_active IS NULL OR payee_active IS NULL"


class Quarantine(MessageJob):
    """Populates ``dead_letters`` without authorising payments or updating balances."""

    handled_table = DEAD_LETTERS

    def __init__(
        self, spark: SparkSession, source: Source, output: str | None = None
    ) -> None:
        super().__init__(spark, output)
        self.bank = Bank(spark, source)

    def select(self, deliveries: DataFrame) -> DataFrame:
        reason = first_match(
            [
                (unreadable(), "unreadable"),
                (F.isnull("message_type"), "unroutable"),
                (has_message_type(QUOTE), ARCHIVE),
                (~F.col("complete"), "missing_key"),
            ]
        )
        return decode_all_messages(deliveries, MONEY_TYPES, keep_payload=True).select(
            "message_id",
            "arrived_at",
            "payload",
            "message_type",
            "pending",
            *_PARTY_IDS,
            reason.alias("reason")
        )

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        pending = batch.messages.where("pending")
        unresolved = self._without_account(pending).withColumn(
            "reason", F.lit("unknown_account")
        )
        quarantined = union_by_name(
            [
                batch.messages.where("reason IS NOT NULL"),
                with_payload(unresolved, pending),
            ]
        )
        transaction.write(TableChange(DEAD_LETTERS, dead_letters(quarantined)))

    def _without_account(self, pending: DataFrame) -> DataFrame:
        """Return messages with an unknown account. Payments with an unknown card are declined, not quarantined."""
        payments = with_parties(pending, self.bank, TRANSFER, CARD_PAYMENT)
        payers = self.bank.accounts.selectExpr("id AS payer_account")
        return union_by_name(
            [
                payments.where(has_message_type(TRANSFER) | F.col("card_known")).where(
                    _UNKNOWN_PARTY
                ),
                pending.where(has_message_type(LOAN_PAYMENT)).join(
                    payers, "payer_account", "left_anti"
                ),
            ]
        )


def quarantine_and_archive_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine malformed, incomplete and unresolvable messages and archive all quotes; reruns add only new ones."""
    job = Quarantine(spark, source, output)
    job.handle(job.bank.stream_messages)
    return job.store.read(DEAD_LETTERS)


def triage_failover_items(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate and classify failover payloads.

    Replayable payloads are written to the ``resubmit`` table in ``output``, and the rest to ``parked``.
    """
    bank = Bank(spark, source)
    store = TableStore(spark, output)
    items = decode(
        bank.failover_items.groupBy("payload").agg(F.count("*").alias("copies")),
        MONEY_TYPES,
    )
    skip_reason = first_match(
        [
            (F.isnull("message_type"), "unroutable"),
            (has_message_type(QUOTE), ARCHIVE),
            (~F.col("complete"), "incomplete"),
            (~F.col("pending"), "processed"),
            (F.isnull("amount"), "bad_amount"),
        ]
    )
    columns = ("payload", "message_type", "verdict", "copies")
    with ScratchFolder(spark, "triage") as scratch:
        items = scratch.keep(
            items.withColumn("verdict", skip_reason).select(
                *columns, *_PARTY_IDS, "loan_id"
            )
        )
        enriched = with_parties(items.where("verdict IS NULL"), bank, *MONEY_TYPES)
        enriched = enriched.withColumn(
            "verdict", F.when(F.expr(_UNKNOWN_PARTY), "unresolved").otherwise(REPLAY)
        )
        triaged = scratch.keep(enriched.select(*columns)).union(
            items.where("verdict IS NOT NULL").select(*columns)
        )
        store.commit(
            TableChange(
                "resubmit", triaged.where(F.col("verdict") == REPLAY), replaces=True
            ),
            TableChange(
                "parked", triaged.where(F.col("verdict") != REPLAY), replaces=True
            ),
        )
    return store.read("resubmit").union(store.read("parked"))


def resubmit_failover_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: FraudSettings = FraudSettings(),
) -> DataFrame:
    """Resubmit each replayable failover payload to the consumer exactly once and return its outcome.

    Payloads are replayed in event-time order, with ``as_of`` as the arrival time and ``replay_no`` as the message id.
    That number is committed before any balance update and never changes, so reruns are idempotent. ``output`` holds
    a separate ledger (see ``Books``) and a ``still_parked`` table of payloads that were not replayable or failed again.
    """
    ledger = Books(spark, source, output, settings, MONEY_TYPES)
    items = triage_failover_items(spark, source)
    is_replayable = F.col("verdict") == REPLAY
    numbered = _assign_replay_numbers(
        items.where(is_replayable).select("payload"), ledger.store
    )
    arrived_at = instant(epoch_micros(as_of)).alias("arrived_at")
    ledger.handle(
        numbered.select(F.col("replay_no").alias("message_id"), arrived_at, "payload")
    )

    outcomes = ledger.read().selectExpr(
        "message_id AS replay_no", "outcome", "status", "reason"
    )
    resubmitted = kept(items.join(numbered, "payload").join(outcomes, "replay_no"))
    skipped = items.where(~is_replayable).selectExpr(
        "payload", "copies", "verdict AS reason"
    )
    failed_again = resubmitted.where(has_outcome(FAILED)).select(*skipped.columns)
    ledger.store.commit(
        TableChange("still_parked", skipped.union(failed_again), replaces=True)
    )
    return resubmitted.select(
        "replay_no", "payload", "copies", "message_type", "outcome", "status"
    )


def _assign_replay_numbers(payloads: DataFrame, store: TableStore) -> DataFrame:
    """Assign sequential ``replay_no`` values to new payloads, commit them and return the full mapping."""
    existing = store.read(_REPLAY_NUMBERS_TABLE, payloads.limit(0))
    new = decode(payloads.join(existing, "payload", "left_anti"), MONEY_TYPES).select(
        "payload", "time_stamp"
    )
    with ScratchFolder(store.spark, "numbering") as scratch:
        new = scratch.keep(
            new.withColumn("undated", F.isnull("time_stamp").cast("int"))
        )
        ranked = SlicedOrdering(new, [], ["undated", "time_stamp", "payload"]).annotate(
            new, place=sum_so_far(F.lit(1))
        )
        store.commit(
            TableChange(
                _REPLAY_NUMBERS_TABLE,
                ranked.select(
                    "payload", (F.col("place") + existing.count()).alias("replay_no")
                ),
            )
        )
    return store.read(_REPLAY_NUMBERS_TABLE)
