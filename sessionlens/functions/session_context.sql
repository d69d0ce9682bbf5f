-- Printed prompt fields and the not-OK flag of every feature row.
SELECT session_group,
       coalesce(patient_name, 'None') AS patient_name,
       coalesce(therapy_name, 'None') AS therapy_name,
       coalesce(CAST(session_number AS VARCHAR), 'None') AS session_number,
       coalesce(session_is_nok = 1, false) AS is_nok,
       coalesce(CAST(pain AS VARCHAR), 'None') AS pain,
       coalesce(CAST(fatigue AS VARCHAR), 'None') AS fatigue,
       coalesce(CAST(quality AS VARCHAR), 'None') AS quality,
       coalesce(CAST(number_exercises AS VARCHAR), 'None') AS number_exercises,
       coalesce(exercise_with_most_incorrect, 'None') AS exercise_with_most_incorrect,
       coalesce(first_exercise_skipped, 'None') AS first_exercise_skipped,
       coalesce(leave_session, 'None') AS leave_session,
       coalesce(CAST(number_of_distinct_exercises AS VARCHAR), 'None') AS number_of_distinct_exercises,
       CASE WHEN perc_correct_repeats IS NULL THEN 'None' WHEN isnan(perc_correct_repeats) THEN 'nan' ELSE CAST(perc_correct_repeats AS VARCHAR) END AS perc_correct_repeats
FROM features_expected
