WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL
  SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, is_item, id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), widths AS (
  SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
  SELECT row_id, is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
         unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS run
  FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
  SELECT d.row_id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
  FROM runs d JOIN runs i USING (run)
  WHERE i.is_item AND NOT d.is_item
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row_id)
WHERE NOT is_item
GROUP BY row_id
