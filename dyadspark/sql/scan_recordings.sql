WITH f AS (
  SELECT regexp_extract(path, '^(.*/[^/]+/[^/]+/[0-9]+/[0-9]+)/(V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+)\.(wav|mp4|json|npz)$', 2) AS file_id,
         regexp_extract(path, '^(.*/[^/]+/[^/]+/[0-9]+/[0-9]+)/(V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+)\.(wav|mp4|json|npz)$', 1) AS folder,
         regexp_extract(path, '^(.*/[^/]+/[^/]+/[0-9]+/[0-9]+)/(V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+)\.(wav|mp4|json|npz)$', 3) AS ext, path
  FROM local_files WHERE regexp_matches(path, '^(.*/[^/]+/[^/]+/[0-9]+/[0-9]+)/(V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+)\.(wav|mp4|json|npz)$'))
SELECT file_id, folder, min(path) FILTER (WHERE ext = 'wav') AS wav, min(path) FILTER (WHERE ext = 'mp4') AS mp4,
       min(path) FILTER (WHERE ext = 'json') AS json, min(path) FILTER (WHERE ext = 'npz') AS npz
FROM f GROUP BY file_id, folder
