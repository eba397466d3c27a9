SELECT 'movie_lines' AS file, l.line_no, CAST(p.n_fields AS INTEGER) AS n_fields, l.line
    FROM movie_lines l JOIN (SELECT line_no, n_fields,
        CASE WHEN n_fields > 0 THEN trim(CASE WHEN starts_with(raw[1], '"') THEN replace(regexp_extract(raw[1], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[1], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[1] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS mid
    FROM (
        SELECT line_no, raw, CASE WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields
        FROM (SELECT line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1) AS raw FROM movie_lines)
    )) p ON p.line_no = l.line_no WHERE p.n_fields < 3
UNION ALL
SELECT 'person_lines' AS file, l.line_no, CAST(p.n_fields AS INTEGER) AS n_fields, l.line
    FROM person_lines l JOIN (SELECT line_no, n_fields,
        CASE WHEN n_fields > 0 THEN trim(CASE WHEN starts_with(raw[1], '"') THEN replace(regexp_extract(raw[1], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[1], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[1] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS pid
    FROM (
        SELECT line_no, raw, CASE WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields
        FROM (SELECT line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1) AS raw FROM person_lines)
    )) p ON p.line_no = l.line_no WHERE p.n_fields < 4
UNION ALL
SELECT 'director_lines' AS file, l.line_no, CAST(p.n_fields AS INTEGER) AS n_fields, l.line
    FROM director_lines l JOIN (SELECT line_no, n_fields,
        CASE WHEN n_fields > 0 THEN trim(CASE WHEN starts_with(raw[1], '"') THEN replace(regexp_extract(raw[1], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[1], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[1] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS did
    FROM (
        SELECT line_no, raw, CASE WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields
        FROM (SELECT line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1) AS raw FROM director_lines)
    )) p ON p.line_no = l.line_no WHERE p.n_fields < 3
UNION ALL
SELECT 'cast_lines' AS file, l.line_no, CAST(p.n_fields AS INTEGER) AS n_fields, l.line
    FROM cast_lines l JOIN (SELECT line_no, n_fields,
        CASE WHEN n_fields > 0 THEN trim(CASE WHEN starts_with(raw[1], '"') THEN replace(regexp_extract(raw[1], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[1], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[1] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS pid
    FROM (
        SELECT line_no, raw, CASE WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields
        FROM (SELECT line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1) AS raw FROM cast_lines)
    )) p ON p.line_no = l.line_no WHERE p.n_fields < 3
UNION ALL
SELECT 'movie_director_lines' AS file, l.line_no, CAST(p.n_fields AS INTEGER) AS n_fields, l.line
    FROM movie_director_lines l JOIN (SELECT line_no, n_fields,
        CASE WHEN n_fields > 0 THEN trim(CASE WHEN starts_with(raw[1], '"') THEN replace(regexp_extract(raw[1], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[1], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[1] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS did
    FROM (
        SELECT line_no, raw, CASE WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields
        FROM (SELECT line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1) AS raw FROM movie_director_lines)
    )) p ON p.line_no = l.line_no WHERE p.n_fields < 2
