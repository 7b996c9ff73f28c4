"""The operators applied to the corpus tables of a folder.

Each query is a function of ``(spark, tables_dir)`` over whole tables; texts
that an operator returns are reported here by their digests.
"""
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import quality, secrets
from tessera.llm.decontamination import find_benchmark_texts
from tessera.llm.fingerprints import edited_fingerprints
from tessera.llm.length_histogram import length_histogram
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.repeated_bytes import remove_repeated_bytes
from tessera.llm.repeated_windows import remove_repeated_windows
from tessera.llm.token_alignment import align_tokenizers
from tessera.llm.token_files import read_tokens, write_tokens
from tessera.sources import load_table
from tessera.sources.storage import scratch_dir

# The id that ends a document in token files.
END_ID = 2


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: str) -> Column:
    """SHA-256 of a text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(F.col(text).cast("binary"), 256)


def repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that remain once 50-word windows of earlier
    documents are removed."""
    kept = remove_repeated_windows(load_table(spark, tables_dir, "documents", "doc_id", "text"), size=50)
    return kept.select("doc_id", "n_words", "n_removed", digest("text").alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by a shingle similarity of 0.85 or more, with the one
    of each group that a deduplicated corpus keeps."""
    return near_duplicates(load_table(spark, tables_dir, "documents", "doc_id", "text"), percent=85, shingle=5)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes of each document,
    with sources weighed 5, 2, 1 in turn and repeated twice at most."""
    docs = load_table(spark, tables_dir, "documents", "doc_id", "text", "source")
    mix = mix_sources(docs, weights=(5, 2, 1), share=1.5, max_epochs=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by text, by page metadata and by both, and
    whether a clean corpus keeps it."""
    docs = load_table(spark, tables_dir, "documents")
    return quality.train(docs, load_table(spark, tables_dir, "labels")).score(docs)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to that of an edited
    version and to the next document's."""
    found = edited_fingerprints(load_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.withColumn("edited_sha256", digest("edited")).drop("edited")


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents written as token ids, and what the files hold of each."""
    path = scratch_dir(spark, "tokens")
    write_tokens(load_table(spark, tables_dir, "documents", "doc_id", "text"), path, tokenizer_file(), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other values in it."""
    docs = load_table(spark, tables_dir, "documents", "doc_id", "text")
    return find_benchmark_texts(docs, load_table(spark, tables_dir, "benchmark"))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens the corpus has under every context limit."""
    return length_histogram(load_table(spark, tables_dir, "documents", "text"), tokenizer_file())


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many each pattern finds, a digest of
    those, and all spans with those that a learnt format adds."""
    docs = load_table(spark, tables_dir, "documents", "doc_id", "text")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the bytes that remain once every 200-byte string that
    occurs more than once is removed."""
    kept = remove_repeated_bytes(load_table(spark, tables_dir, "documents", "doc_id", "text"), size=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", digest("kept").alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens under a byte-level tokenizer line up with
    those under a sentence-piece model."""
    docs = load_table(spark, tables_dir, "documents", "doc_id", "text")
    found = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") != "", digest("groups")).otherwise("")
    return found.withColumn("groups_sha256", groups).drop("groups")
