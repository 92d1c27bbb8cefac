WITH RECURSIVE schedule (loan_id, rate, instalment, months, owed, interest) AS (
    SELECT id, interest_rate, monthly_payment::DOUBLE, 0, -balance::DOUBLE, 0::DOUBLE
    FROM loans WHERE active AND balance < 0 AND monthly_payment > 0 AND isfinite(interest_rate) AND interest_rate >= 0
    UNION ALL
    SELECT loan_id, rate, instalment, months + 1, greatest(owed + owed * rate / 12 - instalment, 0),
           interest + owed * rate / 12
    FROM schedule WHERE owed >= 0.005 AND months < 600
)
SELECT loan_id, min(months) FILTER (owed < 0.005) AS months_to_clear,
       min(interest) FILTER (owed < 0.005) AS total_interest,
       coalesce(min(owed) FILTER (months = 12 AND owed >= 0.005), 0) AS owed_after_year
FROM schedule GROUP BY loan_id
