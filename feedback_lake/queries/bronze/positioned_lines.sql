-- uses: review_records
-- The data lines with their byte offsets and the hash of their canonical JSON.
SELECT line_no, line,
    record IS NULL AS malformed,
    sha256(json_normalize(record)::VARCHAR) AS record_key,
    (sum(strlen(line) + 1) OVER (ORDER BY line_no))::BIGINT AS byte_end,
    byte_end - strlen(line) - 1 AS byte_start,
    (sum(strlen(line) + 1) OVER ())::BIGINT AS source_bytes
FROM review_records
WHERE is_data
