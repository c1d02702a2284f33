WITH pairs AS (
    SELECT user_id, lemma, count(*) OVER (PARTITION BY lemma) AS users
    FROM word_checks
    WHERE user_id NOT IN ('', 'anonymous') AND lemma IS NOT NULL
    GROUP BY user_id, lemma
), together AS (
    SELECT one.lemma, other.lemma AS other_lemma, count(*) AS shared_users,
           count(*) / (one.users + other.users - count(*)) AS similarity
    FROM pairs one JOIN pairs other ON one.user_id = other.user_id AND one.lemma <> other.lemma
    GROUP BY one.lemma, other.lemma, one.users, other.users
    HAVING count(*) >= 2
)
SELECT lemma,
       (row_number() OVER (PARTITION BY lemma ORDER BY similarity DESC, other_lemma))::INT AS rank,
       other_lemma, shared_users, similarity
FROM together
QUALIFY rank <= 10
