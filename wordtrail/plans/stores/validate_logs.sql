SELECT source AS log_name, position AS log_offset,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN if(source = 'rec_log', user_id, id) IS NULL THEN 'no_id'
            WHEN CASE source WHEN 'sentence_log' THEN text IS NULL
                             WHEN 'check_log' THEN user_id IS NULL OR lemma IS NULL
                             WHEN 'result_log' THEN tokens IS NULL
                             ELSE recs IS NULL END THEN 'no_content'
            WHEN source <> 'rec_log' AND ts IS NULL THEN 'no_time'
            WHEN msg_key IS DISTINCT FROM encode(
                CASE source WHEN 'check_log' THEN lemma WHEN 'rec_log' THEN user_id ELSE id END
            ) THEN 'wrong_key' END AS fault
FROM {{decoded}}
WHERE source <> 'event_feed' AND fault IS NOT NULL
