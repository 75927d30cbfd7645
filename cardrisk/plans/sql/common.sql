-- Shared definitions: clean rows, enriched rows, and rows scored under
-- stored model 1 and config 1.
flagged AS (
    SELECT *, ((Time IS NULL OR CAST(Time AS VARCHAR) IN ('nan', '-nan')) OR (V1 IS NULL OR CAST(V1 AS VARCHAR) IN ('nan', '-nan')) OR (V2 IS NULL OR CAST(V2 AS VARCHAR) IN ('nan', '-nan')) OR (V3 IS NULL OR CAST(V3 AS VARCHAR) IN ('nan', '-nan')) OR (V4 IS NULL OR CAST(V4 AS VARCHAR) IN ('nan', '-nan')) OR (V5 IS NULL OR CAST(V5 AS VARCHAR) IN ('nan', '-nan')) OR (V6 IS NULL OR CAST(V6 AS VARCHAR) IN ('nan', '-nan')) OR (V7 IS NULL OR CAST(V7 AS VARCHAR) IN ('nan', '-nan')) OR (V8 IS NULL OR CAST(V8 AS VARCHAR) IN ('nan', '-nan')) OR (V9 IS NULL OR CAST(V9 AS VARCHAR) IN ('nan', '-nan')) OR (V10 IS NULL OR CAST(V10 AS VARCHAR) IN ('nan', '-nan')) OR (V11 IS NULL OR CAST(V11 AS VARCHAR) IN ('nan', '-nan')) OR (V12 IS NULL OR CAST(V12 AS VARCHAR) IN ('nan', '-nan')) OR (V13 IS NULL OR CAST(V13 AS VARCHAR) IN ('nan', '-nan')) OR (V14 IS NULL OR CAST(V14 AS VARCHAR) IN ('nan', '-nan')) OR (V15 IS NULL OR CAST(V15 AS VARCHAR) IN ('nan', '-nan')) OR (V16 IS NULL OR CAST(V16 AS VARCHAR) IN ('nan', '-nan')) OR (V17 IS NULL OR CAST(V17 AS VARCHAR) IN ('nan', '-nan')) OR (V18 IS NULL OR CAST(V18 AS VARCHAR) IN ('nan', '-nan')) OR (V19 IS NULL OR CAST(V19 AS VARCHAR) IN ('nan', '-nan')) OR (V20 IS NULL OR CAST(V20 AS VARCHAR) IN ('nan', '-nan')) OR (V21 IS NULL OR CAST(V21 AS VARCHAR) IN ('nan', '-nan')) OR (V22 IS NULL OR CAST(V22 AS VARCHAR) IN ('nan', '-nan')) OR (V23 IS NULL OR CAST(V23 AS VARCHAR) IN ('nan', '-nan')) OR (V24 IS NULL OR CAST(V24 AS VARCHAR) IN ('nan', '-nan')) OR (V25 IS NULL OR CAST(V25 AS VARCHAR) IN ('nan', '-nan')) OR (V26 IS NULL OR CAST(V26 AS VARCHAR) IN ('nan', '-nan')) OR (V27 IS NULL OR CAST(V27 AS VARCHAR) IN ('nan', '-nan')) OR (V28 IS NULL OR CAST(V28 AS VARCHAR) IN ('nan', '-nan')) OR (Amount IS NULL OR CAST(Amount AS VARCHAR) IN ('nan', '-nan')) OR (Class IS NULL OR CAST(Class AS VARCHAR) IN ('nan', '-nan')) OR txn_id IS NULL OR merchant_id IS NULL OR customer_id IS NULL OR received_at IS NULL) AS has_null FROM card_txns
),
groups AS (
    SELECT min(txn_id) AS txn_id, Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class, merchant_id, customer_id, received_at, count(*) AS copies
    FROM (SELECT txn_id, Time + 0.0 AS Time, V1 + 0.0 AS V1, V2 + 0.0 AS V2, V3 + 0.0 AS V3, V4 + 0.0 AS V4, V5 + 0.0 AS V5, V6 + 0.0 AS V6, V7 + 0.0 AS V7, V8 + 0.0 AS V8, V9 + 0.0 AS V9, V10 + 0.0 AS V10, V11 + 0.0 AS V11, V12 + 0.0 AS V12, V13 + 0.0 AS V13, V14 + 0.0 AS V14, V15 + 0.0 AS V15, V16 + 0.0 AS V16, V17 + 0.0 AS V17, V18 + 0.0 AS V18, V19 + 0.0 AS V19, V20 + 0.0 AS V20, V21 + 0.0 AS V21, V22 + 0.0 AS V22, V23 + 0.0 AS V23, V24 + 0.0 AS V24, V25 + 0.0 AS V25, V26 + 0.0 AS V26, V27 + 0.0 AS V27, V28 + 0.0 AS V28, Amount + 0.0 AS Amount, Class + 0.0 AS Class, merchant_id, customer_id, received_at FROM flagged WHERE NOT has_null)
    GROUP BY Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class, merchant_id, customer_id, received_at
),
clean AS (
    SELECT txn_id, Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, CAST(Class AS INTEGER) AS Class, merchant_id, customer_id, received_at
    FROM groups
    WHERE Amount >= 0 AND Amount <= 50000 AND Class IN (0, 1)
),
enriched AS (
    SELECT *, TIMESTAMP '2024-01-01 00:00:00' + to_microseconds(CAST(round(Time * 1000000) AS BIGINT)) AS transaction_time
    FROM clean
),
customer_counts AS (
    SELECT customer_id, count(*) AS customer_rows FROM enriched GROUP BY customer_id
),
m AS (
    SELECT intercept, amount_mean, CASE WHEN amount_std = 0 THEN 1.0 ELSE amount_std END AS sd, weights[list_position(terms, 'V1')] AS w_V1, weights[list_position(terms, 'V2')] AS w_V2, weights[list_position(terms, 'V3')] AS w_V3, weights[list_position(terms, 'V4')] AS w_V4, weights[list_position(terms, 'V5')] AS w_V5, weights[list_position(terms, 'V6')] AS w_V6, weights[list_position(terms, 'V7')] AS w_V7, weights[list_position(terms, 'V8')] AS w_V8, weights[list_position(terms, 'V9')] AS w_V9, weights[list_position(terms, 'V10')] AS w_V10, weights[list_position(terms, 'V11')] AS w_V11, weights[list_position(terms, 'V12')] AS w_V12, weights[list_position(terms, 'V13')] AS w_V13, weights[list_position(terms, 'V14')] AS w_V14, weights[list_position(terms, 'V15')] AS w_V15, weights[list_position(terms, 'V16')] AS w_V16, weights[list_position(terms, 'V17')] AS w_V17, weights[list_position(terms, 'V18')] AS w_V18, weights[list_position(terms, 'V19')] AS w_V19, weights[list_position(terms, 'V20')] AS w_V20, weights[list_position(terms, 'V21')] AS w_V21, weights[list_position(terms, 'V22')] AS w_V22, weights[list_position(terms, 'V23')] AS w_V23, weights[list_position(terms, 'V24')] AS w_V24, weights[list_position(terms, 'V25')] AS w_V25, weights[list_position(terms, 'V26')] AS w_V26, weights[list_position(terms, 'V27')] AS w_V27, weights[list_position(terms, 'V28')] AS w_V28, weights[list_position(terms, 'Amount_scaled')] AS w_Amount_scaled
    FROM risk_models WHERE model_id = 1
),
cfg AS (
    SELECT * FROM risk_configs WHERE config_id = 1
),
rule_parts AS (
    SELECT e.*, cc.customer_rows,
        CASE WHEN Amount >= cfg.amount_very_high THEN cfg.score_very_high
             WHEN Amount >= cfg.amount_high THEN cfg.score_high
             WHEN Amount >= cfg.amount_moderate THEN cfg.score_moderate ELSE 0.0 END AS amount_score,
        CASE WHEN cc.customer_rows >= cfg.velocity_cutoff THEN cfg.velocity_score ELSE 0.0 END AS velocity_score,
        CASE WHEN hour(e.transaction_time) BETWEEN cfg.off_hours_start AND cfg.off_hours_end THEN cfg.off_hours_score ELSE 0.0 END AS off_hours_score,
        1.0 / (1.0 + exp(-(m.intercept + m.w_V1 * V1 + m.w_V2 * V2 + m.w_V3 * V3 + m.w_V4 * V4 + m.w_V5 * V5 + m.w_V6 * V6 + m.w_V7 * V7 + m.w_V8 * V8 + m.w_V9 * V9 + m.w_V10 * V10 + m.w_V11 * V11 + m.w_V12 * V12 + m.w_V13 * V13 + m.w_V14 * V14 + m.w_V15 * V15 + m.w_V16 * V16 + m.w_V17 * V17 + m.w_V18 * V18 + m.w_V19 * V19 + m.w_V20 * V20 + m.w_V21 * V21 + m.w_V22 * V22 + m.w_V23 * V23 + m.w_V24 * V24 + m.w_V25 * V25 + m.w_V26 * V26 + m.w_V27 * V27 + m.w_V28 * V28 + m.w_Amount_scaled * ((Amount - m.amount_mean) / m.sd)))) AS ml_probability
    FROM enriched e JOIN customer_counts cc USING (customer_id) CROSS JOIN m CROSS JOIN cfg
),
ruled AS (
    SELECT *, least(greatest((amount_score + velocity_score) + off_hours_score, 0.0), 1.0) AS rule_risk FROM rule_parts
),
blended AS (
    SELECT r.*, least(greatest(cfg.rule_weight * rule_risk + cfg.ml_weight * ml_probability, 0.0), 1.0) AS final_risk_score
    FROM ruled r CROSS JOIN cfg
),
scored AS (
    SELECT b.*, CASE WHEN final_risk_score >= cfg.high_cutoff THEN 'HIGH'
                     WHEN final_risk_score >= cfg.medium_cutoff THEN 'MEDIUM' ELSE 'LOW' END AS risk_label
    FROM blended b CROSS JOIN cfg
),
