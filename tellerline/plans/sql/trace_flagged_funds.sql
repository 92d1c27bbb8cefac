WITH RECURSIVE reached (account_id, reached_at, via) AS (
    SELECT account_id, flagged_at, NULL::BIGINT FROM first_flags
    UNION
    SELECT destination_account, time_stamp, id
    FROM reached JOIN large_transfers ON origin_account = account_id AND time_stamp > reached_at
)
SELECT account_id, bool_or(via IS NULL) AS is_seed, min(reached_at) AS reached_at,
       first(via ORDER BY reached_at, via NULLS LAST) AS via_transfer_id
FROM reached GROUP BY account_id
