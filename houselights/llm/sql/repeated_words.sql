WITH windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + 19], ' ') AS spelled
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 18)) AS start FROM document_words)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY spelled ORDER BY doc_id, start) > 1
), remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words)
    ANTI JOIN (SELECT doc_id, start + unnest(range(20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM document_words
LEFT JOIN remaining USING (doc_id)
