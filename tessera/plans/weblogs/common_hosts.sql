SELECT host FROM (SELECT split_part(line, chr(9), 1) AS host FROM web_log_lines WHERE log_day = DATE '2022-05-01') INTERSECT SELECT host FROM (SELECT split_part(line, chr(9), 1) AS host FROM web_log_lines WHERE log_day = DATE '2022-05-02')
EXCEPT SELECT 'host'
