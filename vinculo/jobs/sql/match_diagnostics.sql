WITH linked AS ${linked_notices}, counts AS (
    SELECT 'rows' AS level, match_base_full, count(*) AS n FROM linked GROUP BY ALL
    UNION ALL
    SELECT 'ids', match_base_full, count(DISTINCT [cnpj_pad]) FROM linked GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY level) AS prop FROM counts
