WITH RECURSIVE monthly AS (
    SELECT loan_id, date_trunc('month', date_time)::DATE AS month_start, sum(amount) FILTER (status = 1) AS paid
    FROM loan_payments GROUP BY ALL
), carried (loan_id, instalment, month_start, paid, arrears, months_behind) AS (
    SELECT id, monthly_payment,
           (least(DATE '2025-03-01', (SELECT min(month_start) FROM monthly WHERE loan_id = id))
               - INTERVAL 1 MONTH)::DATE,
           NULL::DECIMAL(28,2), 0::DECIMAL(28,2), 0
    FROM loans WHERE active AND balance < 0 AND monthly_payment > 0
    UNION ALL
    SELECT c.loan_id, instalment, (c.month_start + INTERVAL 1 MONTH)::DATE, coalesce(m.paid, 0),
           greatest(arrears + instalment - coalesce(m.paid, 0), 0),
           if(arrears + instalment > coalesce(m.paid, 0), months_behind + 1, 0)
    FROM carried c LEFT JOIN monthly m ON m.loan_id = c.loan_id AND m.month_start = c.month_start + INTERVAL 1 MONTH
    WHERE c.month_start < DATE '2025-03-01'
)
SELECT loan_id, month_start, paid, arrears, months_behind FROM carried WHERE paid IS NOT NULL
