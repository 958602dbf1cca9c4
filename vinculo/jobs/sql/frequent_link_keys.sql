SELECT cnpj_pad, count(*) AS approx_n
FROM ${prepare_infractions}
GROUP BY cnpj_pad
QUALIFY approx_n >= 0.0015 * sum(count(*)) OVER ()
