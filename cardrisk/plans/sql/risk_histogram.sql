WITH {common},
counts AS (SELECT least(CAST(floor(final_risk_score * 60) AS INTEGER), 59) AS bin, count(*) AS n FROM scored GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, b.bin / 60.0 AS bin_lower, (b.bin + 1) / 60.0 AS bin_upper, CAST(coalesce(n, 0) AS BIGINT) AS transaction_count
FROM (SELECT range AS bin FROM range(60)) b LEFT JOIN counts c ON b.bin = c.bin ORDER BY 1
