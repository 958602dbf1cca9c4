WITH registry AS (SELECT *, NULL::DATE AS data_referencia FROM ${scan_registry}),
    cnae_dictionary AS ${scan_cnae_dictionary}
SELECT * FROM ${build_release}
