WITH RECURSIVE
word_lists AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda place: array_to_string(words[place:place + 3], ' ')
    )) AS shingle
    FROM word_lists
    WHERE len(words) > 0
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS overlap
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes one ON one.doc_id = shared.doc_id JOIN sizes other ON other.doc_id = partner
    WHERE 100 * overlap >= 85 * (one.n_shingles + other.n_shingles - overlap)
),
reached(doc_id, partner) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(partner) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    doc_id IN (SELECT doc_id FROM links) AS is_linked
FROM sizes
