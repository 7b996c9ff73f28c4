"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders the shingles of every document; its k smallest form
the sketch. The sketches' inverted lists tell how many retained values of a
document occur in another one: too few, and no document can be similar. For
those that remain the lists are built over whole shingle sets, rarest
shingles first, so that each document enters only as many lists as one
shared shingle needs, and a text that shares no more than a common passage
enters none. Candidate pairs pass an estimate from the union's sketch, then
the exact Jaccard similarity.

Identical shingle sets count as one *class* throughout, so copies never form
pairs. Within a list, all classes are first compared with the least edited
one; only classes which that leaves in different components are compared
with each other.
"""
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks as b
from tessera.llm import words as w
from tessera.llm.components import connected_components
from tessera.sources.storage import scratch_dir

# Values kept of each document; the chance that the sketch hides a similar
# pair is below MISS.
RETAINED = 48
MISS = 1e-9
# Bytes of text behind one segment of the inverted lists.
SEGMENT_BYTES = 24 << 20

ROW_SCHEMA = "doc_id bigint, n_shingles bigint, first bigint, second bigint, alone bigint, keys array<bigint>, shingles binary"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` hundredths, directly or through others.

    Letters A-Z are lower-cased; a shingle is ``shingle`` consecutive words,
    or all words of a shorter text. Returns, for each row of ``docs``,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of
    its group) and ``kept``, true where the two are equal.

    A NULL text or one without words has no shingles and is a group of its
    own. Rows that repeat a ``doc_id`` each get a row. A row with a NULL
    ``doc_id`` joins its group but never names it; alone, it gets a NULL
    ``component_id`` and is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEGMENT_BYTES)
    packed = b.pack(docs)
    retained = b.answer(b.ask(packed, lambda block: _ask_sketches(_Sets(block, shingle), parts)), _frequencies)
    whole = b.answer(
        b.ask_again(packed, retained, lambda block, told: _ask_sets(_Sets(block, shingle), told, parts, percent)), _frequencies
    )
    rows = b.conclude(
        packed, retained.union(whole), lambda block, told: _rows(_Sets(block, shingle), told, parts, percent), ROW_SCHEMA
    )
    path = scratch_dir(spark, "shingles")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)

    classes = rows.where("n_shingles > 0").groupBy("first", "second").agg(F.min("doc_id").alias("class"))
    members = rows.where("shingles is not null").alias("r").join(
        classes.alias("c"),
        (F.col("r.first") == F.col("c.first")) & (F.col("r.second") == F.col("c.second")) & (F.col("r.doc_id") == F.col("c.class")),
    ).select("class", "alone", "keys", "shingles", F.col("n_shingles").alias("n")).dropDuplicates(["class"])
    path = scratch_dir(spark, "candidates")
    members.write.parquet(path)
    members = spark.read.parquet(path)
    groups = _linked(members, percent)

    named = classes.join(groups, classes["class"] == groups["node"], "left").select(
        "first", "second", F.coalesce("component", "class").alias("component_id")
    )
    found = rows.select("doc_id", "n_shingles", "first", "second").join(named, ["first", "second"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


class _Sets:
    """The distinct shingles of each document of a block, ascending."""

    def __init__(self, block: b.Block, size: int):
        self.block = block
        data = LOWER[block.data]
        starts, ends, bounds = w.spans(data, block.bounds)
        codes, n = w.hashes(data, starts, ends), np.diff(bounds)
        doc, value = [w.owner(bounds)[w.inside(bounds, size)]], [w.windows(codes, size)[w.inside(bounds, size)]]
        for k in range(1, size):
            short = np.flatnonzero(n == k)
            if len(short):
                doc.append(short)
                value.append(w.mix(w.windows(codes, k)[bounds[short]] + np.uint64(k)))
        doc, value = np.concatenate(doc), np.concatenate(value)
        order = np.lexsort((value, doc))
        doc, value = doc[order], value[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
        self.doc, self.value = doc[new], value[new]
        self.bounds = np.searchsorted(self.doc, np.arange(len(n) + 1))
        self.n = np.diff(self.bounds)
        # Two order-free digests of each set.
        self.first, self.second = (self._total(w.mix(self.value ^ np.uint64(salt))) for salt in (0, 0x5851F42D4C957F2D))

    def _total(self, codes: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def sketch(self) -> np.ndarray:
        """Which shingles are among the smallest of their document."""
        return np.arange(len(self.doc)) - self.bounds[:-1][self.doc] < RETAINED

    def similar(self, told: dict[int, bytes], parts: int, percent: int) -> np.ndarray:
        """Which documents share enough retained values with others."""
        kept = self.sketch()
        shared = _told(self.value[kept], told, parts, 0) > 1
        hits = np.bincount(self.doc[kept], shared, len(self.n))
        return (hits >= np.maximum(1, np.minimum(self.n, RETAINED) * least_shared(percent) // RETAINED)) & (self.n > 0)


def least_shared(percent: int, k: int = RETAINED, miss: float = MISS) -> int:
    """How many of k values of the union's sketch two similar sets share,
    but for a chance of ``miss``."""
    p, total = percent / 100, 0.0
    for hits in range(k + 1):
        total += math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
        if total > miss:
            return hits
    return k


def _question(sets: _Sets, use: np.ndarray, parts: int, shift: int) -> Iterator[tuple[int, bytes]]:
    """Values by segment, each once, with the number of different sets in
    this block that have it and the digest of one of them."""
    value, digest = sets.value[use], (sets.first[sets.doc[use]] >> np.uint64(32)).astype(np.uint32)
    order = np.lexsort((digest, value))
    value, digest = value[order], digest[order]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    other = new.copy()
    other[1:] |= digest[1:] != digest[:-1]
    at = np.flatnonzero(new)
    count = np.minimum(np.add.reduceat(other, at, dtype=np.int64) if len(at) else at, 255).astype(np.uint8)
    value, digest = value[at], digest[at]
    for k, part in _segments(value, parts):
        yield k + shift, b.squeeze(b"".join((value[part].tobytes(), digest[part].tobytes(), count[part].tobytes())))


def _segments(value: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Slices of ascending values by equal ranges of the hash space."""
    edges = np.array([k * 2**64 // parts for k in range(1, parts)], np.uint64)
    edges = np.concatenate([[0], np.searchsorted(value, edges), [len(value)]]).astype(np.int64)
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), slice(int(edges[k]), int(edges[k + 1]))


def _frequencies(asked: list[bytes]) -> list[bytes]:
    """For every value, how many different sets have it: exact for one, at
    least two for more."""
    sizes, value, digest, count = [], [], [], []
    for body in map(b.unsqueeze, asked):
        n = len(body) // 13
        sizes.append(n)
        value.append(np.frombuffer(body, np.uint64, n))
        digest.append(np.frombuffer(body, np.uint32, n, 8 * n))
        count.append(np.frombuffer(body, np.uint8, n, 12 * n))
    value, digest, count = map(np.concatenate, (value, digest, count))
    order = np.argsort(value)
    value, digest, count = value[order], digest[order], count[order].astype(np.int64)
    new = np.append(True, value[1:] != value[:-1])
    at = np.flatnonzero(new)
    total = np.add.reduceat(count, at)
    single = (np.maximum.reduceat(count, at) == 1) & (np.minimum.reduceat(digest, at) == np.maximum.reduceat(digest, at))
    total = np.where(single, 1, np.clip(total, 2, 255)).astype(np.uint8)
    out = np.empty(len(order), np.uint8)
    out[order] = total[np.cumsum(new) - 1]
    return [b.squeeze(x.tobytes()) for x in np.split(out, np.cumsum(sizes)[:-1])]


def _told(value: np.ndarray, told: dict[int, bytes], parts: int, shift: int) -> np.ndarray:
    """The frequencies that the segments told for the values asked."""
    asked = np.unique(value)
    answers = [np.frombuffer(b.unsqueeze(told[k + shift]), np.uint8) for k, _ in _segments(asked, parts)]
    return np.concatenate([np.zeros(0, np.uint8), *answers])[np.searchsorted(asked, value)]


def _ask_sketches(sets: _Sets, parts: int) -> Iterator[tuple[int, bytes]]:
    return _question(sets, sets.sketch(), parts, 0)


def _ask_sets(sets: _Sets, told: dict[int, bytes], parts: int, percent: int) -> Iterator[tuple[int, bytes]]:
    return _question(sets, sets.similar(told, parts, percent)[sets.doc], parts, parts)


def _rows(sets: _Sets, told: dict[int, bytes], parts: int, percent: int) -> pa.Table:
    """Each document's digests; for those that may have a similar one also
    their set, and the shared shingles among its rarest, of which any
    similar document has one."""
    use = sets.similar(told, parts, percent)[sets.doc]
    doc, value = sets.doc[use], sets.value[use]
    seen = _told(value, told, parts, parts)
    order = np.lexsort((value, seen, doc))
    place = np.arange(len(doc)) - np.searchsorted(doc, doc)
    rare = place < (sets.n - -(-sets.n * percent // 100) + 1)[doc]
    rare &= seen[order] > 1
    keys, lists = value[order][rare].view(np.int64), np.searchsorted(doc[rare], np.arange(len(sets.n) + 1))
    alone = np.bincount(doc, seen == 1, len(sets.n)).astype(np.int64)
    similar = np.diff(lists) > 0
    keys = [keys[lists[i] : lists[i + 1]] if x else None for i, x in enumerate(similar)]
    shingles = [sets.value[sets.bounds[i] : sets.bounds[i + 1]].tobytes() if x else None for i, x in enumerate(similar)]
    return pa.table(
        {
            "doc_id": sets.block.doc_id,
            "n_shingles": pa.array(sets.n.astype(np.int64)),
            "first": pa.array(sets.first.view(np.int64)),
            "second": pa.array(sets.second.view(np.int64)),
            "alone": pa.array(alone),
            "keys": pa.array(keys, pa.list_(pa.int64())),
            "shingles": pa.array(shingles, pa.binary()),
        }
    )


def _linked(members: DataFrame, percent: int) -> DataFrame:
    """The component of every class that is similar to another."""
    spark = members.sparkSession
    # Shingles that a class alone has come first, so ``rest`` is how many of
    # its shingles are left from this one on, in an order common to all.
    lists = members.select("class", "alone", "n", F.posexplode("keys").alias("place", "key")).withColumn(
        "rest", F.col("n") - F.col("alone") - F.col("place")
    )
    # The least edited class of each list, by shingles that it alone has.
    hubs = lists.groupBy("key").agg(F.min(F.struct("alone", "class", "n", "rest")).alias("hub"), F.count("*").alias("size")).where("size > 1")
    near = lists.join(hubs, "key").where(
        _may_fit(F.col("n"), F.col("rest"), F.col("hub.n"), F.col("hub.rest"), percent) & (F.col("class") != F.col("hub.class"))
    )
    pairs = near.select(F.col("hub.class").alias("a"), F.col("class").alias("b")).distinct()
    path = scratch_dir(spark, "links")
    _similar(pairs, members, percent).write.parquet(path)
    links = spark.read.parquet(path)
    groups = connected_components(links)

    # Lists whose classes are not all in one component: compare across.
    placed = lists.join(groups, lists["class"] == groups["node"], "left").select(
        "key", "class", "n", "rest", F.coalesce("component", "class").alias("component")
    )
    open_lists = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(open_lists.select("key"), "key")
    x, y = placed.alias("x"), placed.alias("y")
    fit = _may_fit(F.col("x.n"), F.col("x.rest"), F.col("y.n"), F.col("y.rest"), percent)
    across = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & fit)
    pairs = across.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
    path = scratch_dir(spark, "links")
    _similar(pairs, members, percent).write.parquet(path)
    return connected_components(links.union(spark.read.parquet(path)))


def _may_fit(m, rest_m, n, rest_n, percent: int):
    """Whether two sets of sizes m and n can be similar if their first common
    shingle leaves this many of each: they must share percent / (100 +
    percent) of m + n, and so have at least as many left."""
    return F.least(rest_m, rest_n) * (100 + percent) >= (m + n) * percent


def _similar(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are similar on their full sets."""
    low = least_shared(percent)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                p, q = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                union = np.sort(np.concatenate([p[:RETAINED], q[:RETAINED]]))
                twice = union[1:] == union[:-1]
                k = min(RETAINED, len(union) - twice.sum())
                if k == RETAINED:
                    # Shared values among the k smallest of the union.
                    rank = np.cumsum(np.append(True, ~twice))[1:]
                    if (twice & (rank <= k)).sum() < low:
                        good.append(False)
                        continue
                both = np.sort(np.concatenate([p, q]))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(p) + len(q) - shared))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    sets = members.select("class", "shingles")
    joined = (
        pairs.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("two")), "b")
        .join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("one")), "a")
        .select("a", "b", "one", "two")
    )
    return joined.mapInArrow(verify, "a bigint, b bigint")
