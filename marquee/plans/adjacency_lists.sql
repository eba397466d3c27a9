WITH edges AS (
    SELECT line_no, tok[1] AS src, tok[2] AS dst
    FROM (SELECT line_no, list_filter(regexp_split_to_array(line, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'), lambda x: x <> '') AS tok FROM link_lines)
),
verts AS (SELECT DISTINCT id FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges))
SELECT v.id, coalesce(a.neighbors, []) AS neighbors
FROM verts v LEFT JOIN (SELECT src, list(dst ORDER BY line_no) AS neighbors FROM edges GROUP BY src) a ON a.src = v.id
