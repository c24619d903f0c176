WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
entries AS (
  SELECT DISTINCT doc_id,
         unnest([array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, 1))])
         AS shingle
  FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM entries),
links AS (
  SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, (SELECT count(*) FROM entries WHERE entries.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
