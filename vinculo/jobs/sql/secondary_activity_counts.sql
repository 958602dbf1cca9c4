WITH linked AS ${linked_notices}, listed AS (
    WITH registry AS (SELECT * FROM linked) SELECT * FROM ${listed_secondary_codes}
), uses AS (
    SELECT code, cnpj_pad, true AS is_primary FROM linked WHERE coded
    UNION ALL
    SELECT listed.code, cnpj_pad, false
    FROM listed JOIN linked USING (src_order)
    WHERE listed.code IS DISTINCT FROM linked.code
)
SELECT code, count(*) FILTER (is_primary) AS n_primary,
    count(*) FILTER (NOT is_primary) AS n_secondary, count(DISTINCT cnpj_pad) AS n_ids
FROM uses
GROUP BY code
