SELECT file_id, count(*) AS n_lines,
       count(DISTINCT [label, split, CAST(batch_idx AS VARCHAR), CAST(archive_idx AS VARCHAR)]) AS n_variants,
       min(row_ord) AS first_row_ord,
       count(DISTINCT [label, split, CAST(batch_idx AS VARCHAR), CAST(archive_idx AS VARCHAR)]) > 1 AS conflicting
FROM filelist GROUP BY file_id HAVING count(*) > 1
