-- uses: positioned_lines
SELECT record_key, min(line_no) AS line_no, arg_min(line, line_no) AS line, count(*) AS copies
FROM positioned_lines
WHERE NOT malformed
GROUP BY record_key
