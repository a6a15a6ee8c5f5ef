-- Every landed review line, with its JSON object if it holds exactly one.
SELECT *,
    ends_with(file_name, '.jsonl') AS is_data,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS record
FROM review_lines
