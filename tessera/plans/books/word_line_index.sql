WITH pieces AS (
    SELECT book, line_no, unnest(string_split(value, ' ')) AS piece FROM book_lines
), words AS (
    SELECT book, line_no, regexp_extract(lower(piece), '^[a-z'']*') AS word FROM pieces
)
SELECT word, book, list_sort(list(DISTINCT line_no)) AS lines FROM words WHERE word <> '' GROUP BY word, book
