"""Connected components of a graph given as pairs of ids."""
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id it reaches) for every id in
    the columns ``a`` and ``b`` of ``links``.

    Alternates two steps until nothing changes: every node's larger
    neighbours are attached to its smallest neighbour, then every node's
    smaller neighbours are. The number of rounds grows with the logarithm of
    the longest chain; each round's links are written to the shared folder.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_dir(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def marks(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before, now = None, marks(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(
            small.select("a", F.col("low").alias("b")).union(small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        )
        before, now = now, marks(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
