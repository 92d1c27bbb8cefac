"""Card spending velocity: recent spending and the historical baseline it is compared with.

A spend is a row of ``id``, ``card_num``, ``time_stamp`` and ``amount``. It enters the recent window on
arrival, moves to the history window when it is three days old and expires after 33 days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.functions.columns import any_of, all_not_null
from tellerline.functions.fraud import LOOKBACK_WINDOW, RECENT_WINDOW
from tellerline.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from tellerline.functions.times import instant
from tellerline.operators.incremental import Batch
from tellerline.operators.lookups import semi_join, union_by_name
from tellerline.operators.timelines import (
    RangeSum,
    with_running_totals,
    with_sliding_sums,
)

SPEND_COLUMNS = ("recent_spend", "history_spend")


def spends_from_transactions(card_transactions: DataFrame) -> DataFrame:
    """Convert recorded card payments to spends, including declined attempts."""
    spends = card_transactions.selectExpr(
        "id", "card_num", "time_stamp", "transfer_value AS amount"
    )
    return spends.where(_is_valid_spend())


def spends_from_messages(card_messages: DataFrame) -> DataFrame:
    return card_messages.selectExpr(
        "message_id AS id", "card_num", "time_stamp", "amount"
    ).where(_is_valid_spend())


def is_within_lookback(as_of_micros: int) -> Column:
    """Check whether a spend can fall in the lookback window of a payment made at or after ``as_of_micros``."""
    return F.col("time_stamp") >= instant(as_of_micros - LOOKBACK_WINDOW)


def spending_at(spends: DataFrame, as_of_micros: int) -> DataFrame:
    """Compute ``recent_spend`` and ``history_spend`` at ``as_of_micros`` for each card with unexpired spends."""
    is_recent = F.col("time_stamp") > instant(as_of_micros - RECENT_WINDOW)
    return (
        spends.where(is_within_lookback(as_of_micros))
        .groupBy("card_num")
        .agg(
            total("amount", is_recent).alias("recent_spend"),
            total("amount", ~is_recent).alias("history_spend"),
        )
    )


def spending_before(card_transactions: DataFrame) -> DataFrame:
    """Add the card's spend totals strictly before each payment, dropping payments with no card or timestamp."""
    return with_sliding_sums(
        card_transactions.where(all_not_null("card_num", "time_stamp")),
        "card_num",
        "time_stamp",
        "id",
        recent_spend=RangeSum("transfer_value", 1 - RECENT_WINDOW, -1),
        history_spend=RangeSum("transfer_value", -LOOKBACK_WINDOW, -RECENT_WINDOW),
    ).transform(_cast_spend_totals)


def get_spending_deltas(
    spends: DataFrame, cards: DataFrame, arrival_range: tuple[int, int]
) -> DataFrame:
    """Return the spend totals of ``cards`` at the start of ``arrival_range``, and the deltas as spends age during it.

    All time filters are pushed down to the scan. Only spends in two intervals the length of ``arrival_range``
    cross a window boundary, so only those are read as individual rows.
    """
    start, end = arrival_range
    initial_totals = spending_at(
        semi_join(spends, cards, ["card_num"]), start
    ).withColumns({"at": F.lit(start).cast("bigint"), "source_id": F.col("card_num")})
    boundary_ages = (RECENT_WINDOW, LOOKBACK_WINDOW + 1)
    crosses_boundary = any_of(
        F.col("time_stamp").between(instant(start - age + 1), instant(end - age))
        for age in boundary_ages
    )
    deltas = _spends_to_deltas(
        semi_join(spends.where(crosses_boundary), cards, ["card_num"]), "id"
    )
    return union_by_name(
        [initial_totals, deltas.where(F.col("at").between(start + 1, end))]
    )


def with_spending_on_arrival(
    payments: DataFrame,
    spend_messages: DataFrame,
    prior_spends: DataFrame,
    batch: Batch,
) -> DataFrame:
    """Add ``recent_spend`` and ``history_spend`` to each card message in ``payments``, as of its arrival.

    The totals draw on all ``prior_spends`` and the ``spend_messages`` that precede the payment in stream order,
    even those with a later event time. All messages must belong to ``batch``.
    """
    prior_deltas = batch.scratch.keep(
        get_spending_deltas(prior_spends, payments, batch.arrivals)
    )
    arrival_position = _stream_position(F.unix_micros("arrived_at"), "message_id")
    batch_deltas = _spends_to_deltas(
        spend_messages.where(_is_valid_spend()), "message_id", known=arrival_position
    )
    deltas = union_by_name(
        [prior_deltas, batch_deltas.where(F.col("at") <= batch.arrivals[1])]
    )
    payment_events = payments.withColumns(
        {"at": F.unix_micros("arrived_at"), "turn": F.col("message_id")}
    )
    return _cast_spend_totals(
        with_running_totals(
            payment_events,
            deltas,
            "card_num",
            ["at", "turn", "source_id"],
            SPEND_COLUMNS,
        )
    ).drop("at", "turn")


def _is_valid_spend() -> Column:
    return all_not_null("card_num", "time_stamp", "amount")


def _spends_to_deltas(
    spends: DataFrame, id_col: str, known: Column | None = None
) -> DataFrame:
    """Expand each spend into a delta per window boundary, plus one at its arrival position ``known`` if given."""
    amount = F.col("amount")
    null_amount = F.lit(None).cast(AMOUNT_TYPE)

    def position_at_age(age: int) -> Column:
        position = _stream_position(F.unix_micros("time_stamp") + age)
        return position if known is None else F.greatest(known, position)

    deltas = [
        (position_at_age(RECENT_WINDOW), -amount, amount),
        (position_at_age(LOOKBACK_WINDOW + 1), null_amount, -amount),
    ]
    if known is not None:
        deltas.append((known, amount, null_amount))
    stacked_deltas = F.stack(
        F.lit(len(deltas)), *(value for delta in deltas for value in delta)
    ).alias("moment", *SPEND_COLUMNS)
    return spends.select(
        "card_num", F.col(id_col).alias("source_id"), stacked_deltas
    ).select("card_num", "moment.*", "source_id", *SPEND_COLUMNS)


def _stream_position(micros: Column, message_id_col: str | None = None) -> Column:
    """Build a stream order sort key. Without a message id, it sorts before all messages in the same microsecond."""
    tiebreaker = F.col(message_id_col) if message_id_col else F.lit(None).cast("bigint")
    return F.struct(micros.alias("at"), tiebreaker.alias("turn"))


def _cast_spend_totals(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.col(name).cast(TOTAL_TYPE) for name in SPEND_COLUMNS}
    )
