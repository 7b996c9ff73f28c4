WITH pieces AS (
    SELECT unnest(string_split(ProgramTitle, ' ')) AS piece FROM broadcast_logs WHERE ProgramTitle IS NOT NULL
), words AS (
    SELECT regexp_extract(lower(piece), '^[a-z]*') AS word FROM pieces
)
SELECT word, COUNT(*) AS count FROM words WHERE word <> '' GROUP BY word
