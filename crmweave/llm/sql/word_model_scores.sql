-- Each document's log10 probability under smoothed counts of whole words. The empty word is the end.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS word
    FROM (
        SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
), counts AS (
    SELECT word, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY word
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT coalesce(sum(uses), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 0.1) / (SELECT coalesce(sum(uses), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY doc_id, held_out
