SELECT file_name, record_no, record FROM ${unwrap_record}
UNION ALL
SELECT file_name, 0, header FROM ${dump_headers}
