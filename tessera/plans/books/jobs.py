"""Word counts, rankings and vocabulary measures over book lines.

Words follow :func:`tessera.functions.words`: single-space split, lower
case, leading run of ``a-z`` (or ``a-z'`` for the apostrophe variants).
Counting is one explode and one hash aggregate with map-side combining, so a
very common word costs one row per task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import LETTERS, LETTERS_AND_APOSTROPHE, words
from tessera.operators import top_k, top_k_per_group
from tessera.sources import load_table, read_text, read_text_glob, write_csv
from tessera.sources.storage import checkpoint_root, load_into

# Default book for the single-book jobs.
DEFAULT_BOOK = "bk00_00000.txt"
DEFAULT_OTHER_BOOK = "bk00_00001.txt"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "book_lines", "book", "value")


def word_counts(lines: DataFrame, letters: str = LETTERS_AND_APOSTROPHE, by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, word, count)`` over a table of lines in column ``value``."""
    exploded = lines.select(*by, F.explode(words("value", letters)).alias("word"))
    return exploded.groupBy(*by, "word").count()


def _book(spark: SparkSession, tables_dir: str, book: str, text_path: str | None = None) -> DataFrame:
    """Lines of one book: from the lines table, or from a text file."""
    if text_path:
        return read_text(spark, text_path)
    return _lines(spark, tables_dir).where(F.col("book") == book).select("value")


def word_count_book(
    spark: SparkSession,
    tables_dir: str,
    book: str = DEFAULT_BOOK,
    output: str | None = None,
    text_path: str | None = None,
) -> DataFrame:
    """Word frequencies of one book, words being leading runs of a-z; with
    ``output`` also written, unsorted, as header-less CSV. With
    ``text_path`` the book is read from that text file."""
    result = word_counts(_book(spark, tables_dir, book, text_path), LETTERS)
    if output:
        write_csv(result, output)
    return result


def word_count_book_apostrophes(
    spark: SparkSession,
    tables_dir: str,
    book: str = DEFAULT_BOOK,
    output: str | None = None,
    text_path: str | None = None,
) -> DataFrame:
    """As :func:`word_count_book`, keeping apostrophes so contractions survive."""
    result = word_counts(_book(spark, tables_dir, book, text_path), LETTERS_AND_APOSTROPHE)
    if output:
        write_csv(result, output)
    return result


def word_count_corpus(
    spark: SparkSession, tables_dir: str, output: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Word frequencies pooled over every book; with ``pattern``, over every
    text file matching that glob, read as one set of lines."""
    lines = read_text_glob(spark, pattern) if pattern else _lines(spark, tables_dir).select("value")
    result = word_counts(lines)
    if output:
        write_csv(result, output)
    return result


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent corpus words (ties: word in code-point order)."""
    return top_k(word_count_corpus(spark, tables_dir), k, F.desc("count"), F.asc("word"))


def word_count_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies per book."""
    return word_counts(_lines(spark, tables_dir), by=("book",))


def top_words_per_book(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent words of each book."""
    ranked = top_k_per_group(word_count_per_book(spark, tables_dir), ["book"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("book", "rank", "word", "count")


def word_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf-idf of each word in each book: tf = count / words in the book,
    idf = ln(N / books containing the word), N = books with any word."""
    # Used three times below; checkpointed so the corpus is tokenised once.
    checkpoint_root(spark)
    per_book = word_count_per_book(spark, tables_dir).checkpoint()
    book_sizes = per_book.groupBy("book").agg(F.sum("count").alias("_book_words"))
    books = per_book.select(F.count_distinct("book")).scalar()
    doc_freq = per_book.groupBy("word").agg(F.count("*").alias("_df"))
    scored = per_book.join(book_sizes, "book").join(doc_freq, "word")
    tf = F.col("count") / F.col("_book_words")
    idf = F.log(books.cast("double") / F.col("_df"))
    return scored.select("book", "word", tf.alias("tf"), idf.alias("idf")).withColumn(
        "tf_idf", F.col("tf") * F.col("idf")
    )


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of adjacent word pairs within a line."""
    tokens = _lines(spark, tables_dir).select(words("value", LETTERS_AND_APOSTROPHE).alias("first"))
    shifted = tokens.withColumn("second", F.slice("first", 2, F.greatest(F.size("first") - 1, F.lit(0))))
    # arrays_zip pads the shorter array, so the last word pairs with NULL and is dropped.
    pairs = shifted.select(F.explode(F.arrays_zip("first", "second")).alias("p")).select("p.first", "p.second")
    return pairs.where(F.col("second").isNotNull()).groupBy("first", "second").count()


def word_line_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """For every word and book, the numbers of the lines that hold it.

    The index is written as a table to ``output``, or to a new folder, in
    ranges of words and sorted within each: a look-up by ``word`` reads only
    the part of a file whose bounds hold it.
    """
    lines = load_table(spark, tables_dir, "book_lines", "book", "line_no", "value")
    found = lines.select("book", "line_no", F.explode(F.array_distinct(words("value", LETTERS_AND_APOSTROPHE))).alias("word"))
    index = found.groupBy("word", "book").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))
    return load_into(index.repartitionByRange("word", "book").sortWithinPartitions("word", "book"), output)


def words_only_in_book(
    spark: SparkSession, tables_dir: str, book_a: str = DEFAULT_BOOK, book_b: str = DEFAULT_OTHER_BOOK
) -> DataFrame:
    """Words of book_a that never occur in book_b, with their count in book_a."""
    in_a = word_counts(_book(spark, tables_dir, book_a))
    in_b = word_counts(_book(spark, tables_dir, book_b)).select("word")
    return in_a.join(in_b, "word", "left_anti")


def distinct_words_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each book's vocabulary size (0 for a book with
    lines but no words)."""
    exploded = _lines(spark, tables_dir).select(
        "book", F.explode_outer(words("value", LETTERS_AND_APOSTROPHE)).alias("w")
    )
    return exploded.groupBy("book").agg(F.approx_count_distinct("w", rsd).cast("double").alias("distinct_words"))


def book_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts, empty and blank lines, and lengths in characters per book."""
    v = F.col("value")
    return _lines(spark, tables_dir).groupBy("book").agg(
        F.count("*").alias("lines"),
        F.count(F.when(v == "", 1)).alias("empty_lines"),
        F.count(F.when(v.rlike(r"^[ \t]*\z"), 1)).alias("blank_lines"),
        F.sum(F.char_length(v)).alias("chars"),
        F.max(F.char_length(v)).cast("int").alias("max_line_chars"),
    )


