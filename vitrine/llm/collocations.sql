-- The 2000 best phrases of two or three words of each language.
WITH texts AS (SELECT coalesce(lang, 'und') AS lang, row_number() OVER () AS row_number,
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
pieces AS (SELECT lang, row_number, unnest(string_split_regex(text, '[.,;:!?\x0A-\x0D]')) AS piece FROM texts),
numbered AS (SELECT lang, row_number() OVER () AS piece_number, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
places AS (SELECT lang, piece_number, unnest(w) AS one, unnest(range(len(w))) AS i FROM numbered),
neighbours AS MATERIALIZED (
    SELECT lang, one, lead(one, 1) OVER piece AS two, lead(one, 2) OVER piece AS three
    FROM places WINDOW piece AS (PARTITION BY piece_number ORDER BY i)
),
phrases AS MATERIALIZED (
    SELECT lang, size, phrase, count(*)::HUGEINT AS f
    FROM (SELECT lang, 1 AS size, one AS phrase FROM neighbours
          UNION ALL SELECT lang, 2, one || ' ' || two FROM neighbours WHERE two IS NOT NULL
          UNION ALL SELECT lang, 3, one || ' ' || two || ' ' || three FROM neighbours WHERE three IS NOT NULL)
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM phrases WHERE size = 1 GROUP BY lang),
candidates AS MATERIALIZED (SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS w FROM phrases WHERE size > 1 AND f >= 10),
parts AS MATERIALIZED (
    SELECT *, array_to_string(w[1:k], ' ') AS head, array_to_string(w[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates)
),
cuts AS MATERIALIZED (
    SELECT c.lang, c.size, c.phrase, c.a, k, x.f AS l, y.f AS r, (1000000 * c.a * c.a) // (x.f * y.f) AS score
    FROM parts c
    JOIN phrases x ON (x.lang, x.phrase) = (c.lang, c.head)
    JOIN phrases y ON (y.lang, y.phrase) = (c.lang, c.tail)
),
longer AS (
    SELECT lang, phrase, max(a) AS most
    FROM (SELECT lang, a, unnest([w[1] || ' ' || w[2], w[2] || ' ' || w[3]]) AS phrase FROM candidates WHERE size = 3)
    GROUP BY ALL
),
scored AS (
    SELECT c.lang, c.phrase, c.a, c.l, c.r, c.score
    FROM cuts c LEFT JOIN longer o ON c.size = 2 AND o.lang = c.lang AND o.phrase = c.phrase
    WHERE o.most IS NULL OR 100 * o.most < 50 * c.a
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY c.score, k) = 1
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM scored)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
