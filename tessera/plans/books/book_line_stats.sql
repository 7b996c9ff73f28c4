SELECT book, COUNT(*) AS lines,
       COUNT(CASE WHEN value = '' THEN 1 END) AS empty_lines,
       COUNT(CASE WHEN regexp_full_match(value, '[ \t]*') THEN 1 END) AS blank_lines,
       CAST(SUM(length(value)) AS BIGINT) AS chars,
       CAST(MAX(length(value)) AS INTEGER) AS max_line_chars
FROM book_lines GROUP BY book
