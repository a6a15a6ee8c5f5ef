-- uses: valid_reviews
-- CRC-32 of each reviewer's UTF-8 bytes, bit by bit with the reflected polynomial 0xEDB88320.
WITH reviewers AS (
    SELECT DISTINCT user_id, hex(encode(user_id)) AS digits FROM valid_reviews
), bits AS (
    SELECT user_id, list_transform(
        range(4 * length(digits)),
        lambda i: (('0x' || substr(digits, i // 8 * 2 + 1, 2))::BIGINT >> (i % 8)) & 1
    ) AS message
    FROM reviewers
)
SELECT user_id,
    (xor(4294967295, list_reduce(
        message, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295
    )) % 10)::INT AS user_split_bucket,
    CASE user_split_bucket WHEN 9 THEN 'test' WHEN 8 THEN 'validation' ELSE 'train' END
        AS split_name
FROM bits
