SELECT CAST(row_number() OVER (ORDER BY file_id) - 1 AS INTEGER) AS rank, file_id
FROM (SELECT DISTINCT file_id FROM filelist WHERE label = 'improvised' AND split = 'dev')
