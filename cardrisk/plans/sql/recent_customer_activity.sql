WITH latest AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) = 1),
whole AS (
    SELECT * FROM latest
    WHERE NOT isnan(Amount) AND Amount BETWEEN 0 AND 50000 AND Class IN (0, 1) AND merchant_id IS NOT NULL AND customer_id IS NOT NULL
        AND list_bool_and(list_transform([Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28], lambda x: x IS NOT NULL AND NOT isnan(x)))
),
single AS (SELECT * FROM whole QUALIFY row_number() OVER (PARTITION BY Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class, merchant_id, customer_id, received_at ORDER BY txn_id) = 1),
t AS (SELECT txn_id, customer_id, merchant_id, Amount, TIMESTAMP '2024-01-01' + to_microseconds(CAST(round(Time * 1000000) AS BIGINT)) AS at FROM single)
SELECT a.txn_id, a.customer_id, a.merchant_id, a.at AS transaction_time,
    count(*) FILTER (WHERE b.at > a.at - INTERVAL 1 HOUR) AS count_1h,
    count(*) FILTER (WHERE b.at > a.at - INTERVAL 24 HOUR) AS count_24h,
    count(*) FILTER (WHERE b.at > a.at - INTERVAL 168 HOUR) AS count_7d,
    coalesce(sum(b.Amount) FILTER (WHERE b.at > a.at - INTERVAL 1 HOUR), 0) AS amount_1h,
    coalesce(sum(b.Amount) FILTER (WHERE b.at > a.at - INTERVAL 24 HOUR), 0) AS amount_24h,
    coalesce(sum(b.Amount) FILTER (WHERE b.at > a.at - INTERVAL 168 HOUR), 0) AS amount_7d,
    count(*) FILTER (WHERE b.merchant_id = a.merchant_id AND b.at < a.at) = 0 AS new_merchant
FROM t a JOIN t b ON a.customer_id = b.customer_id AND b.at <= a.at
GROUP BY ALL
