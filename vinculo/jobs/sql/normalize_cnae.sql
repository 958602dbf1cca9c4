SELECT src_order, code AS primary_cnae_code FROM ${keyed_registry}
