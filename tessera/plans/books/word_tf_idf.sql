WITH pieces AS (
    SELECT book, line_no, unnest(string_split(value, ' ')) AS piece FROM book_lines 
), words AS (
    SELECT book, regexp_extract(lower(piece), '^[a-z'']*') AS word FROM pieces
), c AS (
    SELECT book, word, COUNT(*) AS count FROM words WHERE word <> '' GROUP BY book, word
), b AS (
    SELECT book, SUM(count) AS total FROM c GROUP BY book
), d AS (
    SELECT word, COUNT(*) AS df FROM c GROUP BY word
), n AS (
    SELECT COUNT(*) AS n FROM b
)
SELECT c.book, c.word, CAST(c.count AS DOUBLE) / b.total AS tf, ln(CAST(n.n AS DOUBLE) / d.df) AS idf,
       CAST(c.count AS DOUBLE) / b.total * ln(CAST(n.n AS DOUBLE) / d.df) AS tf_idf
FROM c JOIN b USING (book) JOIN d USING (word), n
