SELECT DISTINCT archive_idx FROM filelist
WHERE label = 'improvised' AND split = 'dev' AND batch_idx = 0 AND archive_idx IS NOT NULL
