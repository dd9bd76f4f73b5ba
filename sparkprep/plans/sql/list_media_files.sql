-- Landed png and wav files with their kind.
SELECT path, modification_time, length, content,
  CASE lower(regexp_extract(path, '\.([^./]+)$', 1)) WHEN 'png' THEN 'image' ELSE 'audio' END AS kind
FROM raw_files WHERE lower(regexp_extract(path, '\.([^./]+)$', 1)) IN ('png', 'wav')
