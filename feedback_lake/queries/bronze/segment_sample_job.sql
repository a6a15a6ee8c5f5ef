-- uses: caught_records
SELECT line_no, segment_no, window_start, byte_start, line
FROM caught_records
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY line_no) = 1
