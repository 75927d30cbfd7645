WITH {common}
SELECT count(*) AS samples, count(*) FILTER (WHERE Class = 1) AS frauds,
    CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE Class = 1)) / count(*) END AS prevalence FROM clean
