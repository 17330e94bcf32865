WITH names AS (
    SELECT regexp_extract_all(lower(regexp_replace(src_name, '([a-z0-9])([A-Z])', '\1 \2', 'g')), '[a-z0-9]+') AS src,
           regexp_extract_all(lower(regexp_replace(tgt_name, '([a-z0-9])([A-Z])', '\1 \2', 'g')), '[a-z0-9]+') AS tgt
    FROM match_reviews
    WHERE accepted
)
SELECT src_word, tgt_word, count(*) AS support, count(*) / sum(count(*)) OVER (PARTITION BY src_word) AS probability
FROM (SELECT unnest(src) AS src_word, unnest(tgt) AS tgt_word FROM names WHERE len(src) = len(tgt))
GROUP BY src_word, tgt_word
QUALIFY src_word <> tgt_word
