WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                    lead(word, 3) OVER text) || ' ' AS following
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place,
           CASE WHEN following = 'under the mit license ' THEN 'mit'
                WHEN following = 'apache license version 2 ' THEN 'apache-2'
                WHEN starts_with(following, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM ahead
    WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
