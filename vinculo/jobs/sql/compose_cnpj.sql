SELECT src_order, cnpj FROM ${keyed_establishments}
