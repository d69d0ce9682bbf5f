-- First and last attempt time per session and whole seconds between.
SELECT session_group, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       CAST(floor((epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 1000000) AS BIGINT) AS span_seconds
FROM exercise_results GROUP BY session_group
