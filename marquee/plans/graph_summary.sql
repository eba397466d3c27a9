WITH edges AS (
    SELECT line_no, tok[1] AS src, tok[2] AS dst
    FROM (SELECT line_no, list_filter(regexp_split_to_array(line, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'), lambda x: x <> '') AS tok FROM link_lines)
),
verts AS (SELECT DISTINCT id FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges))
SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM verts) AS n_vertices,
    (SELECT CAST(count(*) AS BIGINT) FROM edges) AS n_edges,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT src, dst FROM edges)) AS n_distinct_edges,
    (SELECT CAST(count(*) AS BIGINT) FROM verts WHERE id NOT IN (SELECT src FROM edges)) AS n_dangling,
    (SELECT CAST(count(*) AS BIGINT) FROM edges WHERE src = dst) AS n_self_loops
