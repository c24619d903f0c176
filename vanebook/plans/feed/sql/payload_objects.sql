-- uses: bulk_source
WITH documents AS (
    SELECT data, CASE WHEN json_valid(data) AND NOT regexp_matches(
               regexp_replace(data, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf') THEN data END AS document
    FROM (SELECT data FROM sound_items UNION SELECT data FROM station_state)
), objects AS (
    SELECT data, list_reverse(json_keys(document)) AS names, list_reverse(json_extract(document, '$.*')) AS members
    FROM documents
    WHERE json_type(document) = 'OBJECT'
)
SELECT data, map_from_entries([(name, members[list_position(names, name)]) FOR name IN list_distinct(names)]) AS fields
FROM objects
