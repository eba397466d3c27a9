WITH movie_director_rec AS (
    SELECT * FROM (SELECT line_no, n_fields,
        CASE WHEN n_fields > 0 THEN trim(CASE WHEN starts_with(raw[1], '"') THEN replace(regexp_extract(raw[1], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[1], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[1] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS did,
        CASE WHEN n_fields > 1 THEN trim(CASE WHEN starts_with(raw[2], '"') THEN replace(regexp_extract(raw[2], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[2], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[2] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS mid
    FROM (
        SELECT line_no, raw, CASE WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields
        FROM (SELECT line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1) AS raw FROM movie_director_lines)
    )) WHERE n_fields >= 2
),
director_rec AS (
    SELECT * FROM (SELECT line_no, n_fields,
        CASE WHEN n_fields > 0 THEN trim(CASE WHEN starts_with(raw[1], '"') THEN replace(regexp_extract(raw[1], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[1], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[1] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS did,
        CASE WHEN n_fields > 1 THEN trim(CASE WHEN starts_with(raw[2], '"') THEN replace(regexp_extract(raw[2], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[2], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[2] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS fname,
        CASE WHEN n_fields > 2 THEN trim(CASE WHEN starts_with(raw[3], '"') THEN replace(regexp_extract(raw[3], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[3], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[3] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS lname
    FROM (
        SELECT line_no, raw, CASE WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields
        FROM (SELECT line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1) AS raw FROM director_lines)
    )) WHERE n_fields >= 3
),
directors AS (
    SELECT did, fname, lname, line_no
    FROM director_rec QUALIFY row_number() OVER (PARTITION BY did ORDER BY line_no DESC) = 1
),
resolved_dir AS (SELECT l.line_no, l.mid, d.did, d.fname, d.lname FROM movie_director_rec l JOIN directors d ON d.did = l.did)
SELECT * FROM resolved_dir
