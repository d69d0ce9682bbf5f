-- Per patient: repetitions done of those prescribed, and days between sessions.
WITH attempts AS (SELECT DISTINCT * FROM exercise_results WHERE patient_id IS NOT NULL),
reps AS (
  SELECT patient_id, count(DISTINCT session_group) AS sessions,
         coalesce(sum(prescribed_repeats) FILTER (correct_repeats + wrong_repeats IS NOT NULL), 0) AS prescribed_repeats,
         coalesce(sum(correct_repeats + wrong_repeats) FILTER (prescribed_repeats IS NOT NULL), 0) AS done_repeats
  FROM attempts GROUP BY patient_id),
starts AS (
  SELECT patient_id, session_group, CAST(min(recorded_at) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT patient_id, session_group, CAST(recorded_at AS TIMESTAMPTZ) AS recorded_at FROM attempts WHERE session_group IS NOT NULL)
  GROUP BY ALL HAVING min(recorded_at) IS NOT NULL),
gaps AS (SELECT patient_id, day, day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS gap FROM starts),
spans AS (SELECT patient_id, avg(gap) AS mean_gap_days, max(gap) AS longest_gap_days, max(day) AS last_session_day FROM gaps GROUP BY patient_id)
SELECT patient_id, sessions, CAST(prescribed_repeats AS BIGINT) AS prescribed_repeats, CAST(done_repeats AS BIGINT) AS done_repeats,
       CAST(done_repeats AS DOUBLE) / nullif(prescribed_repeats, 0) AS share_done, mean_gap_days, longest_gap_days, last_session_day
FROM reps LEFT JOIN spans USING (patient_id)
