SELECT DISTINCT user_id FROM word_checks WHERE user_id IS NOT NULL
