SELECT file_id, label, split, batch_idx, archive_idx, row_ord
FROM filelist WHERE label = 'improvised' AND split = 'dev'
