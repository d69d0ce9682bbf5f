-- Sessions, attempts, training time and active period per patient.
SELECT patient_id, count(DISTINCT session_group) AS sessions, count(*) AS attempts,
       CAST(coalesce(sum(training_time), 0) AS BIGINT) AS training_time,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM exercise_results GROUP BY patient_id
