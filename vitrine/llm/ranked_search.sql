-- The ten best documents for each benchmark item, by exact integer scores.
WITH doc_terms AS (
    SELECT row_number, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text, row_number() OVER () AS row_number FROM documents)
),
item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
lengths AS (SELECT row_number, count(*) AS n FROM doc_terms GROUP BY row_number),
totals AS (SELECT count(*)::BIGINT AS documents, sum(n)::BIGINT AS terms FROM lengths),
postings AS (SELECT row_number, doc_id, term, count(*) AS tf FROM doc_terms GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2.0::DOUBLE * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term
),
scores AS (
    SELECT i.item_id, p.row_number, p.doc_id,
           sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * documents) // terms))))::BIGINT AS score
    FROM item_terms i JOIN postings p USING (term) JOIN weights USING (term) JOIN lengths USING (row_number), totals
    GROUP BY ALL HAVING score > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS FIRST) AS rank FROM scores)
SELECT item_id, rank::INT AS rank, doc_id, score FROM ranked WHERE rank <= 10
