WITH {common}
SELECT merchant_id, count(*) FILTER (WHERE risk_label = 'HIGH') AS high_rows, count(*) FILTER (WHERE risk_label = 'MEDIUM') AS medium_rows,
    count(*) FILTER (WHERE risk_label = 'LOW') AS low_rows, count(*) FILTER (WHERE Class = 1) AS frauds,
    count(*) FILTER (WHERE Class = 1 AND risk_label = 'HIGH') AS frauds_high FROM scored GROUP BY 1 ORDER BY 1
