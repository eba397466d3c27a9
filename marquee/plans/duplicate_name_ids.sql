WITH names AS (
    SELECT line_no, CAST(tok[1] AS INTEGER) AS id, tok[2] AS name
    FROM (SELECT line_no, list_filter(regexp_split_to_array(line, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'), lambda x: x <> '') AS tok FROM name_lines)
)
SELECT id, CAST(count(*) AS BIGINT) AS n_lines, list(name ORDER BY line_no) AS names FROM names GROUP BY id HAVING count(*) >= 2
