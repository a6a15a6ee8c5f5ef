-- uses: positioned_lines
SELECT line_no, byte_start, byte_end, line, malformed
FROM positioned_lines
WHERE byte_end <= least(16777216, source_bytes // 2)
