WITH p AS (
    SELECT line_id, string_split(line, chr(9)) AS pieces FROM number_lines
)
SELECT line_id,
       CAST(len(pieces) AS INTEGER) AS fields,
       CAST(len(list_filter(pieces, lambda x: x = '')) AS INTEGER) AS empty_fields,
       CAST(len(list_filter(pieces, lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+'))) AS INTEGER) AS integers,
       CAST(len(pieces) - len(list_filter(pieces, lambda x: x = '')) - len(list_filter(pieces, lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+'))) AS INTEGER) AS bad_fields,
       CAST(list_sum(list_transform(list_filter(pieces, lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+')), lambda x: CAST(trim(x) AS BIGINT))) AS BIGINT) AS line_total
FROM p
