SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) AS rn FROM card_txns) WHERE rn = 1
