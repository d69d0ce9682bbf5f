-- Per therapy: sessions, not-OK sessions, mean accuracy and pain, training time.
SELECT therapy_name, count(*) AS sessions, count(*) FILTER (WHERE session_is_nok = 1) AS nok_sessions,
       avg(perc_correct_repeats) FILTER (WHERE NOT isnan(perc_correct_repeats)) AS mean_accuracy,
       avg(pain) AS mean_pain, CAST(sum(training_time) AS BIGINT) AS total_training_time
FROM features_expected GROUP BY therapy_name
