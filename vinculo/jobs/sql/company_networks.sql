WITH RECURSIVE rooted AS (
    SELECT repeat('0', 8 - length(cnpj_basico)) || cnpj_basico AS root,
        lower(trim(correio_eletronico, ' ')) AS mail, ddd_1, telefone_1
    FROM establishments
    WHERE cnpj_basico <> ''
), contacts AS (
    SELECT root, [mail] AS contact FROM rooted WHERE mail <> ''
    UNION ALL
    SELECT root, [ddd_1, telefone_1] FROM rooted WHERE ddd_1 <> '' AND telefone_1 <> ''
), ties AS (
    SELECT DISTINCT unnest([root, hub]) AS one, unnest([hub, root]) AS other
    FROM (SELECT root, min(root) OVER (PARTITION BY contact) AS hub FROM contacts)
), reached(start, root) AS (
    -- Only a root with no smaller neighbour can be the smallest of its network.
    SELECT root, root FROM rooted WHERE root NOT IN (SELECT one FROM ties WHERE other < one)
    UNION
    SELECT start, other FROM reached JOIN ties ON root = one WHERE other > start
), networks AS (
    SELECT root, min(start) AS network_id FROM reached GROUP BY root
), cited AS (
    SELECT cnpj_pad[:8] AS root, count(*) AS n
    FROM ${prepare_infractions}
    WHERE length(cnpj_pad) = 14
    GROUP BY ALL
)
SELECT root AS cnpj_root, network_id, count(*) OVER network AS n_roots,
    coalesce(sum(n) OVER network, 0)::BIGINT AS network_notices
FROM networks LEFT JOIN cited USING (root)
WINDOW network AS (PARTITION BY network_id)
