SELECT src_order, data_auto, year(data_auto)::INTEGER AS ano FROM infractions
