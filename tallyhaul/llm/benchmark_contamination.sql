WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
postings AS (
    SELECT doc_id, unnest(words) AS term, unnest(range(len(words))) AS place FROM worded WHERE doc_id IS NOT NULL),
windows AS (
    SELECT DISTINCT item_id, words[at_word:at_word + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS at_word FROM worded WHERE doc_id IS NULL)
    WHERE len(words) > 0),
terms AS (SELECT DISTINCT phrase, unnest(phrase) AS term, unnest(range(len(phrase))) AS step FROM windows),
anchors AS (
    SELECT phrase, term, step
    FROM terms LEFT JOIN (SELECT term, count(*) AS uses FROM postings GROUP BY term) USING (term)
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY coalesce(uses, 0), step) = 1),
probes AS (
    SELECT doc_id, phrase, place - anchors.step AS opening, terms.term, terms.step, unnest([-1, 0, 1]) AS shift
    FROM anchors JOIN postings USING (term) JOIN terms USING (phrase)),
matches AS (
    SELECT doc_id, phrase, opening, count(*) FILTER (shift = 0) = len(phrase) AS exact
    FROM (SELECT *, opening + step + shift AS place FROM probes) JOIN postings USING (doc_id, term, place)
    GROUP BY doc_id, phrase, opening HAVING count(DISTINCT step) = len(phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit
    FROM (SELECT doc_id, unnest(range(opening, opening + len(phrase))) AS place FROM matches WHERE exact)
    GROUP BY doc_id),
items AS (
    SELECT doc_id, count(*) FILTER (quoted) AS n_items, count(*) FILTER (NOT quoted) AS n_near_items,
           string_agg(item_id, ',' ORDER BY item_id) FILTER (quoted) AS listed
    FROM (SELECT doc_id, item_id, bool_or(exact) AS quoted FROM matches JOIN windows USING (phrase) GROUP BY ALL)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated,
       coalesce(n_near_items, 0) AS n_near_items
FROM worded LEFT JOIN hits USING (doc_id) LEFT JOIN items USING (doc_id)
WHERE doc_id IS NOT NULL
