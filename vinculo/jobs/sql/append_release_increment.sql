WITH published AS ${build_release}, unseen AS (
    SELECT u.update_id AS src_order, u.* EXCLUDE (update_id)
    FROM infraction_updates u
    ANTI JOIN infractions i
        ON u.num_ai IS NOT DISTINCT FROM i.num_ai
        AND u.cpf_cnpj IS NOT DISTINCT FROM i.cpf_cnpj
        AND u.data_auto IS NOT DISTINCT FROM i.data_auto
), increment AS (
    WITH infractions AS (
        WITH infractions AS (SELECT * FROM unseen) SELECT * FROM ${dedup_keep_first}
    )
    SELECT * FROM ${drop_columns}
)
SELECT * FROM published
UNION ALL
SELECT * EXCLUDE (src_order),
    printf('BRINF_%06d', (SELECT count(*) FROM published) + row_number() OVER (ORDER BY src_order))
FROM increment
