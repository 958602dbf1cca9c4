SELECT src_order, uf AS state_abbr, coded AS has_primary_cnae,
    count(*) OVER (PARTITION BY uf, coded) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM ${linked_notices}
QUALIFY row_number() OVER (PARTITION BY uf, coded ORDER BY sha256('audit:' || src_order)) <= 25
