-- Any non-NULL value per session, taken as the largest.
SELECT session_group,
       max(patient_id) AS patient_id,
       max(patient_name) AS patient_name,
       max(patient_age) AS patient_age,
       max(therapy_name) AS therapy_name,
       max(session_number) AS session_number,
       max(leave_session) AS leave_session,
       max(session_is_nok) AS session_is_nok,
       max(pain) AS pain,
       max(fatigue) AS fatigue,
       max(quality) AS quality
FROM exercise_results GROUP BY session_group
