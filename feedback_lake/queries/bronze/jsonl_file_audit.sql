-- uses: review_records
SELECT file_name, is_data,
    count(*) AS line_count,
    sum(strlen(line) + 1)::BIGINT AS byte_count,
    sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS sha256,
    CASE WHEN is_data THEN count(*) - count(record) END AS malformed_lines,
    CASE WHEN is_data THEN count(*) FILTER (NOT list_has_all(json_keys(record), [
        'rating', 'title', 'text', 'asin', 'parent_asin', 'user_id', 'timestamp', 'helpful_vote',
        'verified_purchase'
    ])) END AS incomplete_records
FROM review_records
GROUP BY file_name, is_data
