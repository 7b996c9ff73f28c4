SELECT State,
       CAST(COALESCE(SUM(CASE WHEN Color = 'Yellow' THEN "Count" END), 0) AS BIGINT) AS Yellow,
       CAST(COALESCE(SUM(CASE WHEN Color = 'Blue' THEN "Count" END), 0) AS BIGINT) AS Blue,
       CAST(COALESCE(SUM(CASE WHEN Color = 'Red' THEN "Count" END), 0) AS BIGINT) AS Red,
       CAST(COALESCE(SUM(CASE WHEN Color = 'Green' THEN "Count" END), 0) AS BIGINT) AS Green,
       CAST(COALESCE(SUM(CASE WHEN Color = 'Orange' THEN "Count" END), 0) AS BIGINT) AS Orange,
       CAST(COALESCE(SUM(CASE WHEN Color = 'Brown' THEN "Count" END), 0) AS BIGINT) AS Brown,
       CAST(COALESCE(SUM(CASE WHEN Color IS NULL OR Color NOT IN ('Yellow', 'Blue', 'Red', 'Green', 'Orange', 'Brown') THEN "Count" END), 0) AS BIGINT) AS other_colors
FROM candy_counts GROUP BY State
