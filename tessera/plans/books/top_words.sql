WITH pieces AS (
    SELECT book, line_no, unnest(string_split(value, ' ')) AS piece FROM book_lines 
), words AS (
    SELECT book, regexp_extract(lower(piece), '^[a-z'']*') AS word FROM pieces
)
SELECT word, COUNT(*) AS count FROM words WHERE word <> '' GROUP BY word
ORDER BY count DESC, word LIMIT 10
