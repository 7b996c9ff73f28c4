WITH pieces AS (
    SELECT book, line_no, unnest(string_split(value, ' ')) AS piece FROM book_lines 
), words AS (
    SELECT book, regexp_extract(lower(piece), '^[a-z'']*') AS word FROM pieces
), c AS (
    SELECT book, word, COUNT(*) AS count FROM words WHERE word <> '' GROUP BY book, word
), r AS (
    SELECT book, CAST(row_number() OVER (PARTITION BY book ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c
)
SELECT * FROM r WHERE rank <= 5
