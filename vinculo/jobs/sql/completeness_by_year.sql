WITH flags AS (
    SELECT ano AS year, coalesce(COLUMNS('.*')::VARCHAR, '') = '' AS '\0' FROM ${build_release}
)
SELECT year AS ano, variable, count(*) AS n, count(*) FILTER (missing) AS n_missing,
    n_missing / n AS prop_missing
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (year)) INTO NAME variable VALUE missing)
GROUP BY year, variable
