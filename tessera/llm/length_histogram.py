"""Token counts of a corpus for every context limit, from one histogram.

Documents are counted by their encoded length. Sums over the lengths from a
limit upwards then tell, for that limit, how many documents are cut and how
many tokens remain, without reading the corpus again.
"""
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import words as w
from tessera.llm.tokens import token_counts
from tessera.sources.storage import scratch_dir

# Lengths summed at once; sums of whole ranges are carried between them.
RANGE = 1 << 12


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per encoded length that occurs, in tokens.

    ``documents`` and ``tokens`` count the documents of that ``length``;
    ``longer_documents`` and ``longer_tokens`` those of at least it. With the
    length as a context limit, ``truncated_total`` is what remains of the
    corpus when every document is cut to it; ``quantile`` is the share of
    documents of at most this length.

    A NULL or empty text has length 0. Each row counts, also where a
    ``doc_id`` repeats. An empty table has no lengths. ``tokenizer`` is a file
    of the tokenizers library that every executor can read.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, 0, 16 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(token_counts(batch.column(0), tokenizer))], ["length"])

    counted = docs.select("text").mapInArrow(lengths, "length bigint").groupBy("length").agg(F.count("*").alias("documents"))
    # Written once, as the plan below reads it twice and encoding is costly.
    path = scratch_dir(docs.sparkSession, "lengths")
    counted.write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    counted = counted.withColumn("tokens", F.col("length") * F.col("documents")).withColumn("range", F.floor(F.col("length") / RANGE))

    ranges = counted.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    upwards = Window.partitionBy("range").orderBy(F.desc("length"))
    return (
        counted.join(ranges, "range")
        .withColumn("longer_documents", F.col("later_documents") + F.sum("documents").over(upwards))
        .withColumn("longer_tokens", F.col("later_tokens") + F.sum("tokens").over(upwards))
        .select(
            "length",
            "documents",
            "tokens",
            "longer_documents",
            "longer_tokens",
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")).alias("truncated_total"),
            ((F.col("all_documents") - F.col("longer_documents") + F.col("documents")) / F.col("all_documents")).alias("quantile"),
        )
    )
