WITH pieces AS (
    SELECT book, line_no, generate_subscripts(string_split(value, ' '), 1) AS pos,
           unnest(string_split(value, ' ')) AS piece
    FROM book_lines
), words AS (
    SELECT book, line_no, pos, regexp_extract(lower(piece), '^[a-z'']*') AS word FROM pieces
), kept AS (
    SELECT book, line_no, word, row_number() OVER (PARTITION BY book, line_no ORDER BY pos) AS k
    FROM words WHERE word <> ''
)
SELECT a.word AS first, b.word AS second, COUNT(*) AS count
FROM kept a JOIN kept b ON a.book = b.book AND a.line_no = b.line_no AND b.k = a.k + 1
GROUP BY a.word, b.word
