-- Per therapy: distinct non-NULL sessions, attempts, skipped attempts, skip share, sessions left early.
WITH s AS (
    SELECT therapy_name, session_group, count(*) AS a, count(leave_exercise) AS sk, bool_or(leave_session IS NOT NULL) AS early
    FROM exercise_results GROUP BY therapy_name, session_group
)
SELECT therapy_name, count(session_group) AS sessions, CAST(sum(a) AS BIGINT) AS attempts, CAST(sum(sk) AS BIGINT) AS skipped,
       count(*) FILTER (WHERE session_group IS NOT NULL AND early) AS sessions_left_early,
       CAST(sum(sk) AS DOUBLE) / sum(a) AS skip_share
FROM s GROUP BY therapy_name
