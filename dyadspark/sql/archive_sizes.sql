WITH p AS (SELECT DISTINCT label, split, batch_idx, archive_idx,
               label || '/' || split || '/' || printf('%04d', batch_idx) || '/' || printf('%04d', archive_idx) || '.tar' AS tar_path
        FROM filelist WHERE label = 'improvised' AND split = 'dev' AND batch_idx IS NOT NULL AND archive_idx IS NOT NULL),
s AS (SELECT p.batch_idx, p.archive_idx, p.tar_path, o.size_bytes IS NOT NULL AS present, o.size_bytes
      FROM p LEFT JOIN remote_objects o ON o.object_key = p.tar_path)
SELECT *, size_bytes / 1073741824.0 AS size_gib FROM s
UNION ALL
SELECT NULL, NULL, NULL, NULL, sum(size_bytes), sum(size_bytes) / 1073741824.0 FROM s
