SELECT file_name, replace(line, ',', ';') AS header FROM ${dump_lines} WHERE is_header
