WITH paired AS (
    SELECT record_id, o.primary_cnae_code AS old_code, n.primary_cnae_code AS new_code,
        o.cnae_section_code AS old_section, n.cnae_section_code AS new_section
    FROM ${build_release} o JOIN ${release_from_files} n USING (record_id)
)
SELECT record_id,
    CASE
        WHEN old_code IS NULL AND new_code IS NOT NULL THEN 'gained'
        WHEN old_code IS NOT NULL AND new_code IS NULL THEN 'lost'
        WHEN old_code <> new_code THEN 'recoded'
        ELSE 'section_changed'
    END AS change,
    old_code, new_code, old_section, new_section
FROM paired
WHERE old_code IS DISTINCT FROM new_code OR old_section IS DISTINCT FROM new_section
