SELECT position AS feed_seq,
       CASE outcome WHEN 'check' THEN 'word_checks' WHEN 'accepted' THEN 'sentences'
            ELSE 'sentence_results' END AS destination,
       if(outcome = 'check', lemma, id) AS msg_key,
       id, if(outcome = 'check', NULL, cleaned) AS text, url, ts,
       nullif(outcome, 'check') AS status,
       if(outcome = 'rejected', 'no_japanese', NULL) AS reason
FROM {{gated_events}}
WHERE outcome IN ('check', 'accepted', 'rejected')
