WITH {common},
t AS (SELECT CAST(round(k * 0.05, 2) AS DOUBLE) AS threshold FROM (SELECT range AS k FROM range(21))),
tot AS (SELECT count(*) FILTER (WHERE Class = 1) AS frauds FROM scored)
SELECT threshold, count(s.txn_id) AS flagged, count(s.txn_id) FILTER (WHERE s.Class = 1) AS frauds_flagged,
    CASE WHEN count(s.txn_id) = 0 THEN NULL ELSE (count(s.txn_id) FILTER (WHERE s.Class = 1)) / count(s.txn_id) END AS precision,
    CASE WHEN any_value(tot.frauds) = 0 THEN NULL ELSE (count(s.txn_id) FILTER (WHERE s.Class = 1)) / any_value(tot.frauds) END AS recall
FROM t CROSS JOIN tot LEFT JOIN scored s ON s.final_risk_score >= t.threshold GROUP BY threshold ORDER BY threshold
