SELECT DISTINCT host FROM (SELECT split_part(line, chr(9), 1) AS host FROM web_log_lines WHERE log_day = DATE '2022-05-01')
WHERE host <> 'host' AND host NOT IN (SELECT split_part(line, chr(9), 1) AS host FROM web_log_lines WHERE log_day = DATE '2022-05-02')
