-- uses: positioned_lines
WITH windows AS (
    SELECT i::INT AS segment_no,
        source_bytes // 32 AS width,
        least(1048576, width // 2) AS bytes,
        CASE WHEN i = 31 THEN source_bytes - 31 * width ELSE width END AS extent,
        i * width + ('0x' || sha256('59990|' || i)[:15])::BIGINT % (extent - bytes + 1)
            AS window_start
    FROM (SELECT max(source_bytes) AS source_bytes, unnest(range(32)) AS i FROM positioned_lines)
)
SELECT line_no, segment_no, window_start, byte_start, line, record_key
FROM positioned_lines
JOIN windows ON byte_start > window_start AND byte_end <= window_start + bytes
WHERE NOT malformed
