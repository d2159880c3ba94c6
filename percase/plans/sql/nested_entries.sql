-- The second level of every JSON object: one row per top-level key and site, last keys only.
-- A top-level value that is no object gives one row without a site.
-- uses: json_documents
WITH periods AS (
    SELECT file_id, saved_at, file_kind, p.key AS label, p.id AS period_position, p.type, p.value
    FROM json_documents, json_each(as_object) p
    QUALIFY p.id = max(p.id) OVER (PARTITION BY file_id, p.key)
)
SELECT file_id, saved_at, file_kind, label, s.key AS site,
       [period_position, s.id]::BIGINT[] AS position,
       CASE WHEN s.type = 'OBJECT' THEN s.value END AS metrics
FROM periods, json_each(CASE WHEN periods.type = 'OBJECT' THEN periods.value END) s
QUALIFY s.id = max(s.id) OVER (PARTITION BY file_id, label, s.key)
UNION ALL
SELECT file_id, saved_at, file_kind, label, NULL, [period_position, 0]::BIGINT[], NULL
FROM periods
WHERE type NOT IN ('OBJECT', 'NULL')
