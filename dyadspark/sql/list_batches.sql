SELECT DISTINCT batch_idx FROM filelist
WHERE label = 'improvised' AND split = 'dev' AND batch_idx IS NOT NULL
