-- Every payload of the feed and the logs, with all fields that any record can have.
WITH raw(source, position, msg_key, payload, arrived_at) AS (
    SELECT 'event_feed', feed_seq, NULL::BLOB, payload, received_at FROM event_feed
    UNION ALL
    SELECT 'sentence_log', log_offset, msg_key, try(decode(msg_value)), logged_at FROM sentence_log
    UNION ALL
    SELECT 'check_log', log_offset, msg_key, try(decode(msg_value)), logged_at FROM check_log
    UNION ALL
    SELECT 'result_log', log_offset, msg_key, try(decode(msg_value)), logged_at FROM result_log
    UNION ALL
    SELECT 'rec_log', log_offset, msg_key, try(decode(msg_value)), logged_at FROM rec_log
), documents AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc FROM raw
)
SELECT source, position, msg_key, arrived_at, doc IS NOT NULL AS readable,
       CASE WHEN json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'ts' AS BIGINT) END AS ts,
       unnest(from_json(doc, '{
           "event_type": "TEXT", "id": "TEXT", "text": "TEXT", "url": "TEXT", "title": "TEXT",
           "sentence_id": "TEXT", "user_id": "TEXT", "lemma": "TEXT", "surface": "TEXT",
           "pos": "TEXT", "pos_en": "TEXT", "cform": "TEXT", "conjugation": "TEXT",
           "reading": "TEXT", "status": "TEXT", "reason": "TEXT", "token_count": "INTEGER",
           "tokens": [{"surface": "TEXT", "lemma": "TEXT", "reading": "TEXT", "pos": "TEXT",
                       "pos_en": "TEXT", "ctype": "TEXT", "cform": "TEXT", "conjugation": "TEXT"}],
           "recs": [{"lemma": "TEXT", "score": "FLOAT"}]}'))
FROM documents
