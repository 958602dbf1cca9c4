SELECT count(*) AS total_cnpjs_unicos,
    count(*) FILTER (coded) AS cnpjs_com_cnae_principal,
    count(*) FILTER (NOT coded) AS cnpjs_sem_cnae_principal,
    avg(coded::INTEGER) AS prop_cnpjs_com_cnae_principal
FROM (SELECT DISTINCT cnpj_pad, coded FROM ${linked_notices})
