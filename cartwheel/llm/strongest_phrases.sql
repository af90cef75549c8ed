WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )),
            '[^\x20\x09]+'
        ) AS words
    FROM documents
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
grams AS (
    SELECT lang,
        unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM pieces, range(1, 5) AS sizes(size)
),
frequent AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM grams GROUP BY lang, words HAVING f >= 30
),
cuts AS (
    SELECT lang, words, phrase, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent own
    WHERE len(words) >= 2 AND NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words)
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
            AND 100 * longer.f >= 80 * own.f
    )
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r,
        (2000000::HUGEINT * a // (head.f + rest.f))::BIGINT AS score
    FROM cuts
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    JOIN frequent rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
