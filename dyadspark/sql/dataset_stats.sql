WITH p AS (
  SELECT regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 1) AS vendor, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 2) AS session,
         regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 3) AS interaction, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 4) AS participant
  FROM filelist WHERE regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)')),
k AS (SELECT vendor, session, vendor || '_' || session AS s, vendor || '_' || session || '_' || interaction AS i,
             vendor || '_' || participant AS pp FROM p)
SELECT 'all' AS level, NULL::VARCHAR AS vendor, NULL::VARCHAR AS session, count(DISTINCT vendor) AS n_vendors,
       count(DISTINCT s) AS n_sessions, count(DISTINCT i) AS n_interactions, count(DISTINCT pp) AS n_participants,
       count(*) AS n_recordings FROM k
UNION ALL
SELECT 'vendor', vendor, NULL, count(DISTINCT vendor), count(DISTINCT s), count(DISTINCT i), count(DISTINCT pp), count(*)
FROM k GROUP BY vendor
UNION ALL
SELECT 'session', vendor, session, count(DISTINCT vendor), count(DISTINCT s), count(DISTINCT i), count(DISTINCT pp), count(*)
FROM k GROUP BY vendor, session
