-- For each document, its words that lie in ten consecutive words of a benchmark item.
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_documents
), item_words AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_windows AS (
    SELECT item_id, words[place:place + 9] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM item_words)
    WHERE len(words) > 0
), doc_windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM doc_words)
), doc_phrases AS (
    SELECT doc_id, place, ahead[1:width] AS phrase
    FROM doc_windows, (SELECT DISTINCT len(phrase) AS width FROM item_windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS word
    FROM doc_phrases JOIN item_windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM doc_words) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
