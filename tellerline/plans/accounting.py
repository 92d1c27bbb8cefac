"""Double-entry postings, statements and balance history, derived from the recorded tables.

A stored balance already includes every recorded posting, so historical balances are computed backwards from it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerline.functions.money import TOTAL_TYPE, coalesce_to_zero, safe_divide, total
from tellerline.functions.times import truncate_to_month
from tellerline.operators.lookups import join_lookup, union_by_name
from tellerline.operators.movements import (
    get_account_postings,
    is_accepted_with_amount,
    get_movements,
    postings,
)
from tellerline.operators.ordered import SlicedOrdering, sum_overall, sum_so_far
from tellerline.sources.tables import Bank, Source


def all_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Union recorded transfers, card payments and loan payments, adding the paying account and its owner."""
    bank = Bank(spark, source)
    return join_lookup(
        get_movements(bank), "payer_account", bank.accounts, payer_user="users_id"
    ).select(
        *("kind", "movement_id", "payer_account", "payer_user", "payee_account"),
        *("card_num", "loan_id", "amount", "moved_at", "status"),
    )


def ledger_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return a debit and a credit posting that sum to zero for every accepted movement."""
    return postings(Bank(spark, source))


def outcome_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up record counts and amounts from kind, status and day (``detail`` 3) to the grand total (0)."""
    bank = Bank(spark, source)
    quotes = bank.stocks.selectExpr(
        "'quote' AS kind", "status", "time_stamp AS moved_at"
    )
    daily_totals = (
        union_by_name([get_movements(bank, find_card_payers=False), quotes])
        .groupBy("kind", "status", F.to_date("moved_at").alias("record_day"))
        .agg(F.count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
    )
    parent_keys = F.expr("IF(detail > 1, kind, NULL)"), F.expr(
        "IF(detail > 2, status, NULL)"
    )
    parent_window = Window.partitionBy("detail", *parent_keys)
    share = F.when(
        F.expr("detail > 0"),
        F.col("row_count") / F.sum("row_count").over(parent_window),
    ).otherwise(1.0)
    # A placeholder row with a null kind guarantees a grand total even when the input is empty.
    return (
        union_by_name([daily_totals, spark.range(1).toDF("row_count")])
        .rollup("kind", "status", "record_day")
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("detail"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
        )
        .where("kind IS NOT NULL OR detail = 0")
        .select(
            "detail",
            "kind",
            "status",
            "record_day",
            "row_count",
            "total_amount",
            share.alias("parent_share"),
        )
    )


def account_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's postings with sequential line numbers and a running balance."""
    bank = Bank(spark, source)
    account_postings = get_account_postings(bank)
    debit_first = (F.col("leg") == "credit").cast("int")
    numbered_postings = SlicedOrdering(
        account_postings,
        ["account_id"],
        ["posted_at", "kind", "movement_id", debit_first],
    ).annotate(
        account_postings,
        line_no=sum_so_far(F.lit(1)),
        posted_so_far=sum_so_far("amount"),
        posted_overall=sum_overall("amount"),
    )
    statements = numbered_postings.join(
        bank.accounts.selectExpr("id AS account_id", "balance"), "account_id"
    )
    balance_after = F.expr("balance - (posted_overall - posted_so_far)").cast(
        TOTAL_TYPE
    )
    return statements.withColumn("balance_after", balance_after).select(
        "account_id",
        "line_no",
        "kind",
        "movement_id",
        "leg",
        "posted_at",
        "amount",
        "balance_after",
    )


def monthly_balance_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's closing, lowest and average end-of-day balance for every month in which any money moved.

    Postings are netted per day first, so an account's window partition has at most one row per calendar day. Each
    balance is weighted by the number of days it was in effect, which avoids generating a row for every day.
    """
    bank = Bank(spark, source)
    months = (
        get_movements(bank, find_card_payers=False)
        .where(is_accepted_with_amount())
        .agg(F.collect_set(truncate_to_month("moved_at")))
    )
    month_starts = (
        bank.accounts.where("balance IS NOT NULL")
        .withColumn("months", months.scalar())
        .selectExpr("id AS account_id", "balance", "explode(months) AS day")
    )
    dated_postings = (
        get_account_postings(bank)
        .where("posted_at IS NOT NULL")
        .withColumn("day", F.to_date("posted_at"))
    )
    desc_window = Window.partitionBy("account_id").orderBy(F.desc("day"))
    stored_balance = F.max("balance").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    subsequent_net = F.sum("net").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_change_date = F.least(F.lag("day").over(desc_window), F.last_day("day") + 1)
    return (
        union_by_name([dated_postings, month_starts])
        .groupBy("account_id", "day")
        .agg(
            F.count("amount").alias("postings"),
            total("amount").alias("net"),
            F.max("balance").alias("balance"),
        )
        .withColumns(
            {
                "at_close": (stored_balance - coalesce_to_zero(subsequent_net)).cast(
                    TOTAL_TYPE
                ),
                "days": F.datediff(next_change_date, "day"),
            }
        )
        .where("at_close IS NOT NULL")
        .groupBy("account_id", truncate_to_month("day").alias("month_start"))
        .agg(
            F.sum("postings").alias("postings"),
            total("net").alias("net_change"),
            F.max_by("at_close", "day").alias("closing_balance"),
            F.min("at_close").alias("lowest_balance"),
            safe_divide(F.sum(F.expr("at_close * days")), F.sum("days")).alias(
                "average_balance"
            ),
        )
    )


def daily_trial_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Sum debits and credits by day and account or loan type. Unmatched postings go to the suspense book."""
    bank = Bank(spark, source)
    books = bank.accounts.selectExpr(
        "'account' AS book", "id", "account_type AS book_type"
    ).union(bank.loans.selectExpr("'loan' AS book", "id", "loan_type AS book_type"))
    return (
        postings(bank)
        .join(books, F.expr("entity = book AND entity_id = id"), "left")
        .fillna({"book": "suspense"})
        .groupBy(F.to_date("posted_at").alias("posting_day"), "book", "book_type")
        .agg(
            F.count("*").alias("postings"),
            total(-F.col("amount"), F.expr("amount < 0")).alias("debits"),
            total("amount", F.expr("amount > 0")).alias("credits"),
        )
        .withColumn("net", F.expr("credits - debits").cast(TOTAL_TYPE))
    )
