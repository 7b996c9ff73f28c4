WITH pieces AS (
    SELECT book, line_no, unnest(string_split(value, ' ')) AS piece FROM book_lines 
), words AS (
    SELECT book, regexp_extract(lower(piece), '^[a-z'']*') AS word FROM pieces
), a AS (
    SELECT word, COUNT(*) AS count FROM words WHERE word <> '' AND book = 'bk00_00000.txt' GROUP BY word
)
SELECT word, count FROM a
WHERE word NOT IN (SELECT word FROM words WHERE word <> '' AND book = 'bk00_00001.txt')
