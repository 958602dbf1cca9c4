SELECT (SELECT count(*) FROM infractions) AS all_rows,
    (SELECT count(*) FROM ${filter_legal_entities}) AS corporate_rows,
    (SELECT count(*) FROM ${filter_year_window}) AS window_rows,
    (SELECT count(*) FROM ${prepare_infractions}) AS release_rows
