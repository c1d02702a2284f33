WITH events AS (
    SELECT *, epoch_us(arrived_at) AS micros FROM {{gated_events}} WHERE id IS NOT NULL
)
SELECT sentence.position AS feed_seq, sentence.id AS sentence_id,
       count(DISTINCT click.id) AS checks, count(DISTINCT click.lemma) AS words,
       min(click.micros // 1000 - sentence.micros // 1000) AS first_check_ms
FROM (FROM events WHERE outcome = 'accepted') sentence
LEFT JOIN (FROM events WHERE outcome = 'check') click
    ON click.sentence_id = sentence.id AND abs(click.micros - sentence.micros) <= 30 * 60 * 1000000
GROUP BY sentence.position, sentence.id
