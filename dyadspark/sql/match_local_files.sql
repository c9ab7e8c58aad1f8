WITH loc AS (SELECT file_id, '/mnt/corpus/local/' || arg_min_null(label, row_ord) || '/' || arg_min_null(split, row_ord) || '/'
                   || printf('%04d', arg_min_null(batch_idx, row_ord)) || '/' || printf('%04d', arg_min_null(archive_idx, row_ord)) AS folder
            FROM filelist WHERE label IS NOT NULL AND split IS NOT NULL AND batch_idx IS NOT NULL AND archive_idx IS NOT NULL
            GROUP BY file_id),
lf AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS name FROM local_files),
hits AS (SELECT loc.file_id, loc.folder, lf.path FROM loc JOIN lf ON lf.folder = loc.folder AND starts_with(lf.name, loc.file_id))
SELECT file_id, folder, path, true AS found FROM hits
UNION ALL
SELECT file_id, folder, NULL, false FROM loc WHERE file_id NOT IN (SELECT file_id FROM hits)
