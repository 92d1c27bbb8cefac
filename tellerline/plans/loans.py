"""Loan repayment progress, arrears and payoff projections."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerline.functions.columns import is_finite
from tellerline.functions.money import TOTAL_TYPE, coalesce_to_zero, safe_divide, total
from tellerline.functions.times import epoch_micros, instant, truncate_to_month
from tellerline.operators.lookups import join_lookup
from tellerline.settings import DEFAULT_AS_OF
from tellerline.sources.tables import Bank, Source
from tellerline.statuses import Status, accepted, declined, has_status

# A debt of less than half a cent counts as paid off. The projection horizon is fifty years.
PAYOFF_TOLERANCE = 0.005
PROJECTED_MONTHS = 600


def loan_repayment_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each loan's accepted and declined payments, outstanding balance and amount paid by third parties."""
    bank = Bank(spark, source)
    payments = join_lookup(
        bank.loan_payments, "account_id", bank.accounts, payer="users_id"
    )
    totals = (
        join_lookup(payments, "loan_id", bank.loans, borrower="users_id")
        .groupBy("loan_id")
        .agg(
            F.count_if(accepted()).alias("accepted"),
            total("amount", accepted()).alias("paid"),
            F.count_if(declined()).alias("declined"),
            F.count_if(has_status(Status.PAYMENT_TOO_LARGE)).alias("too_large"),
            F.max(F.when(accepted(), F.col("date_time"))).alias("last_paid_at"),
            total("amount", accepted() & F.expr("payer <> borrower")).alias(
                "paid_by_others"
            ),
        )
    )
    borrowed = F.expr("paid + owed")
    return (
        bank.loans.selectExpr("id AS loan_id", "-balance AS owed")
        .join(totals, "loan_id", "left")
        .fillna(0, ["accepted", "paid", "declined", "too_large", "paid_by_others"])
        .withColumn("repaid_share", F.when(borrowed > 0, safe_divide("paid", borrowed)))
    )


def loan_monthly_arrears(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly payments and arrears for each open loan, from its first payment month up to ``as_of`` (exclusive).

    Overpayments clear arrears but do not carry forward as credit. Arrears therefore equal the cumulative shortfall
    minus its running minimum (capped at zero), which avoids month-by-month recursion.
    """
    bank = Bank(spark, source)
    as_of_micros = epoch_micros(as_of)
    paid_by_month = (
        bank.loan_payments.where(F.col("date_time") < instant(as_of_micros))
        .groupBy("loan_id", truncate_to_month("date_time").alias("month"))
        .agg(total("amount", accepted()).alias("paid"))
        .groupBy("loan_id")
        .agg(
            F.min("month").alias("first"),
            F.map_from_entries(F.collect_list(F.struct("month", "paid"))).alias("paid"),
        )
    )
    last_month = truncate_to_month(instant(as_of_micros - 1))
    months = F.sequence(
        F.coalesce("first", last_month), last_month, F.expr("INTERVAL 1 MONTH")
    )
    running_window = (
        Window.partitionBy("loan_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_paid_up_month = F.coalesce(
        F.max(F.expr("IF(arrears = 0, month_no, NULL)")).over(running_window), F.lit(0)
    )
    return (
        _get_open_loans(bank)
        .join(paid_by_month, "loan_id", "left")
        .withColumn("month_start", F.explode(months))
        .withColumn("paid", coalesce_to_zero(F.expr("paid[month_start]")))
        .withColumn("month_no", F.row_number().over(running_window))
        .withColumn(
            "shortfall",
            F.sum(F.expr("monthly_payment - paid"))
            .over(running_window)
            .cast(TOTAL_TYPE),
        )
        .withColumn(
            "arrears",
            (
                F.col("shortfall")
                - F.least(F.min("shortfall").over(running_window), F.lit(0))
            ).cast(TOTAL_TYPE),
        )
        .withColumn("months_behind", F.col("month_no") - last_paid_up_month)
        .select("loan_id", "month_start", "paid", "arrears", "months_behind")
    )


def loan_payoff_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project the months to payoff and total interest for each open loan at its current instalment.

    The principal portion of an instalment grows by the monthly rate each month, so both values have a closed
    form based on the sum of a geometric series.
    """
    loans = (
        _get_open_loans(Bank(spark, source))
        .where((F.col("interest_rate") >= 0) & is_finite("interest_rate"))
        .selectExpr(
            "loan_id",
            "double(-balance) AS debt",
            "double(monthly_payment) AS payment",
            "interest_rate",
        )
        .selectExpr(
            "*",
            "interest_rate / 12 AS rate",
            "payment - debt * interest_rate / 12 AS first_repayment",
        )
    )
    debt, rate, first_repayment, months = map(
        F.col, ("debt", "rate", "first_repayment", "months_to_clear")
    )

    def project_balance(num_months: Column) -> Column:
        annuity_factor = F.when(rate == 0, num_months).otherwise(
            F.expm1(num_months * F.log1p(rate)) / rate
        )
        return debt - first_repayment * annuity_factor

    payoff_factor = (debt - PAYOFF_TOLERANCE) / first_repayment
    exact_months = F.when(rate == 0, payoff_factor).otherwise(
        F.log1p(rate * payoff_factor) / F.log1p(rate)
    )
    payoff_months = F.when(
        exact_months < PROJECTED_MONTHS, F.floor(exact_months) + 1
    ).cast("int")
    interest = F.when(
        rate > 0, months * F.col("payment") + project_balance(months) - debt
    ).otherwise(0.0)
    return loans.withColumn(
        "months_to_clear", F.when(first_repayment > 0, payoff_months)
    ).select(
        "loan_id",
        "months_to_clear",
        F.when(months.isNotNull(), interest).alias("total_interest"),
        F.when(months <= 12, 0.0)
        .otherwise(project_balance(F.lit(12)))
        .alias("owed_after_year"),
    )


def _get_open_loans(bank: Bank) -> DataFrame:
    return bank.loans.where(
        "active AND balance < 0 AND monthly_payment > 0"
    ).withColumnRenamed("id", "loan_id")
