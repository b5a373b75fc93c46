SELECT account_kind, account_id, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY account_kind))::BIGINT AS log_rows
FROM (
    SELECT 'user' AS account_kind, user_id AS account_id FROM user_actions
    UNION ALL
    SELECT 'courier', courier_id FROM courier_actions
)
WHERE account_id IS NOT NULL
GROUP BY 1, 2
QUALIFY 100 * estimated_rows >= log_rows
