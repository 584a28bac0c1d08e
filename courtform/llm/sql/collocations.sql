-- Each language's 2,000 strongest phrases of two to four words that occur at least 30 times.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), runs AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3,
        unnest(words[4:]) AS w4
    FROM pieces
), phrases AS (
    SELECT lang, unnest([
        w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3, w1 || ' ' || w2 || ' ' || w3 || ' ' || w4
    ]) AS phrase
    FROM runs
), counts AS (
    SELECT lang, phrase, count(*) AS f FROM phrases WHERE phrase IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words
    FROM counts WHERE f >= 30 AND contains(phrase, ' ')
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM runs GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = weakest.lang AND longer.phrase != weakest.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' ')
        AND 100 * longer.a >= 80 * weakest.a
)
QUALIFY rank <= 2000
