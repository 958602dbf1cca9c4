WITH population AS (
    SELECT cnpj, nullif(state, '') AS state, opened, closed, first_notice,
        left(repeat('0', 7 - length(activity)) || nullif(activity, ''), 2) AS division
    FROM ${establishment_lives}
    LEFT JOIN (SELECT cnpj_pad, min(data_auto) AS first_notice FROM ${prepare_infractions} GROUP BY 1)
        ON cnpj_pad = cnpj
)
SELECT cited.cnpj, cited.first_notice, peer.cnpj AS control_cnpj,
    abs(peer.opened - cited.opened)::INTEGER AS gap_days
FROM population cited
LEFT JOIN (SELECT * FROM population WHERE first_notice IS NULL) peer
    ON peer.state = cited.state AND peer.division = cited.division AND cited.opened IS NOT NULL
    AND cited.first_notice BETWEEN peer.opened AND coalesce(peer.closed, DATE '9999-12-31')
WHERE cited.first_notice IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cited.cnpj ORDER BY gap_days, peer.cnpj) = 1
