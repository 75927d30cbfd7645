WITH {common},
counts AS (
    SELECT
        (SELECT count(*) FROM card_txns) AS loaded,
        (SELECT count(*) FROM flagged WHERE has_null) AS nulls,
        (SELECT sum(copies - 1) FROM groups) AS duplicates,
        (SELECT count(*) FROM groups WHERE NOT (Amount >= 0 AND Amount <= 50000)) AS amounts,
        (SELECT count(*) FROM groups WHERE Amount >= 0 AND Amount <= 50000 AND Class NOT IN (0, 1)) AS labels
)
SELECT * FROM (
    SELECT 1 AS position, 'nulls' AS step, loaded AS rows_in, nulls AS rows_removed, loaded - nulls AS rows_out FROM counts
    UNION ALL SELECT 2, 'duplicates', loaded - nulls, duplicates, loaded - nulls - duplicates FROM counts
    UNION ALL SELECT 3, 'amounts', loaded - nulls - duplicates, amounts, loaded - nulls - duplicates - amounts FROM counts
    UNION ALL SELECT 4, 'labels', loaded - nulls - duplicates - amounts, labels, loaded - nulls - duplicates - amounts - labels FROM counts
) ORDER BY position
