WITH {common},
c AS (SELECT Class, count(*) AS rows FROM clean GROUP BY 1)
SELECT Class, rows, (SELECT count(*) FROM clean) / (2.0 * rows) AS weight FROM c ORDER BY 1
