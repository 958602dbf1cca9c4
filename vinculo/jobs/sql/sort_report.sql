SELECT * FROM ${count_by} ORDER BY n DESC, uf NULLS LAST
