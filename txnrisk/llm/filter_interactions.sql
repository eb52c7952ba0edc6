WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           list_filter([
               CASE WHEN len(words) < 50 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ], lambda letter: letter IS NOT NULL) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS chain, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique(chain) = 5
), fates AS (
    SELECT *, list_contains(fails, chain[step]) AS fails_here,
           list_has_any(fails, chain[1:step - 1]) AS went_earlier
    FROM judged, steps
), counted AS (
    SELECT part, array_to_string(chain, '') AS filter_order, step, chain[step] AS letter,
           count(*) FILTER (NOT fails_here AND NOT went_earlier) AS kept,
           count(*) FILTER (fails_here AND NOT went_earlier) AS removed,
           count(*) FILTER (fails_here AND went_earlier) AS redundant,
           count(*) FILTER (fails_here AND len(fails) = 1) AS unique_fails,
           count(*) FILTER (fails_here AND NOT went_earlier AND good) AS good_lost,
           count(*) FILTER (fails_here AND NOT went_earlier AND toxic) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
