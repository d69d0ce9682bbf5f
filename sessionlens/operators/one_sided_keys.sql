-- Non-NULL keys in only one feature run, with side and row count.
WITH ke AS (SELECT session_group AS k, count(*) AS n FROM features_expected WHERE session_group IS NOT NULL GROUP BY 1),
ka AS (SELECT session_group AS k, count(*) AS n FROM features_actual WHERE session_group IS NOT NULL GROUP BY 1)
SELECT ke.k AS session_group, 'expected' AS side, ke.n AS rows FROM ke WHERE ke.k NOT IN (SELECT k FROM ka)
UNION ALL
SELECT ka.k, 'actual', ka.n FROM ka WHERE ka.k NOT IN (SELECT k FROM ke)
