SELECT DISTINCT label, split, batch_idx, archive_idx,
       label || '/' || split || '/' || printf('%04d', batch_idx) || '/' || printf('%04d', archive_idx) AS folder,
       label || '/' || split || '/' || printf('%04d', batch_idx) || '/' || printf('%04d', archive_idx) || '.tar' AS tar_path
FROM filelist
WHERE label IS NOT NULL AND split IS NOT NULL AND batch_idx IS NOT NULL AND archive_idx IS NOT NULL
