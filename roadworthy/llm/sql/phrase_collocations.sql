WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
sizes AS (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (
        SELECT lang, unnest(flatten([
            [array_to_string(words[start:start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)]
            FOR width IN [1, 2, 3, 4]])) AS phrase
        FROM pieces)
    GROUP BY lang, phrase
    HAVING count(*) >= 30),
weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, front.a AS l, back.a AS r,
        CAST(CAST(cuts.a AS HUGEINT) * 2000000 // (front.a + back.a) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) AS cuts
    JOIN frequent AS front ON front.lang = cuts.lang AND front.words = cuts.words[:cut]
    JOIN frequent AS back ON back.lang = cuts.lang AND back.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN sizes USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM frequent AS longer
    WHERE longer.lang = weakest.lang AND longer.phrase <> weakest.phrase AND 100 * longer.a >= 80 * weakest.a
        AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' '))
QUALIFY rank <= 2000
