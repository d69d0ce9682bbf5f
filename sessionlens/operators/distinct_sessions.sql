-- Distinct session keys with attempt counts.
SELECT session_group, count(*) AS attempts FROM exercise_results GROUP BY session_group
