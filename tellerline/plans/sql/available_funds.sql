SELECT id AS account_id,
       (balance::DECIMAL(28,2) - coalesce(credit_limit, 0))::DECIMAL(28,2) AS available,
       CASE WHEN credit_limit < 0 AND balance IS NOT NULL
            THEN if(balance < 0, balance::DOUBLE / credit_limit::DOUBLE, 0) END AS credit_used,
       coalesce(active AND available > 0, false) AS can_pay
FROM accounts
