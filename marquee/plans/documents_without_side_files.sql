WITH movie_rec AS (
    SELECT * FROM (SELECT line_no, n_fields,
        CASE WHEN n_fields > 0 THEN trim(CASE WHEN starts_with(raw[1], '"') THEN replace(regexp_extract(raw[1], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[1], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[1] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS mid,
        CASE WHEN n_fields > 1 THEN trim(CASE WHEN starts_with(raw[2], '"') THEN replace(regexp_extract(raw[2], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[2], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[2] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS name,
        CASE WHEN n_fields > 2 THEN trim(CASE WHEN starts_with(raw[3], '"') THEN replace(regexp_extract(raw[3], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[3], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[3] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS year,
        CASE WHEN n_fields > 3 THEN trim(CASE WHEN starts_with(raw[4], '"') THEN replace(regexp_extract(raw[4], '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(raw[4], '^"(?:[^"]|"")*"(.*)$', 1) ELSE raw[4] END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS rank
    FROM (
        SELECT line_no, raw, CASE WHEN line = '' THEN 0 ELSE len(raw) END AS n_fields
        FROM (SELECT line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1) AS raw FROM movie_lines)
    )) WHERE n_fields >= 3
),
movies AS (
    SELECT mid AS _id, name, year, CASE WHEN n_fields >= 4 THEN rank END AS rank, line_no
    FROM movie_rec QUALIFY row_number() OVER (PARTITION BY mid ORDER BY line_no DESC) = 1
)
SELECT _id, name, year, rank, [] AS "cast", [] AS directors FROM movies
