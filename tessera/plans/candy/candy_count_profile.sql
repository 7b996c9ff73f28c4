SELECT COUNT("Count") AS count, AVG("Count") AS mean, STDDEV_SAMP("Count") AS stddev,
       MIN("Count") AS min, MAX("Count") AS max
FROM candy_counts
