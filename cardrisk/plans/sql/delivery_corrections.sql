WITH d AS (SELECT DISTINCT * FROM card_txns),
ends AS (
    SELECT txn_id, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
        arg_min(Class, received_at) AS c0, arg_max(Class, received_at) AS c1,
        arg_min(Amount, received_at) AS a0, arg_max(Amount, received_at) AS a1
    FROM d GROUP BY txn_id
)
SELECT txn_id, deliveries, first_received, last_received, c0 IS DISTINCT FROM c1 AS class_changed, a0 IS DISTINCT FROM a1 AS amount_changed
FROM ends WHERE deliveries >= 2
