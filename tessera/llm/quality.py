"""A quality classifier trained by co-training.

Two views see different things of a document. The *text* view sees which
words and punctuation it contains, whether it shouts and whether it repeats
itself. The *page* view sees where it comes from and how it is
laid out: language, source, length, lines, and its shares of punctuation,
digits, capitals and repeated words. Each view is a logistic regression; in
every round each labels the unlabelled documents it is sure of for the other
one. The calibrated views are then combined.

Labelled documents are a bounded sample. Every other document takes part in
every round where it lies: what those with a sure label would change in a
view is summed up over the corpus as a quadratic bound of their loss, one
slope and one curvature per weight.
"""
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import words as w

BUCKETS = 1 << 18  # of hashed words; the first two mark shouting and stuttering
SLICE_BYTES = 1 << 20  # of text viewed at once
PLACES = 64  # of hashed languages and sources

# Between the words of the text view: all ASCII but letters and digits.
_NOT_ALNUM = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.array([i + 32 if ord("A") <= i <= ord("Z") else i for i in range(256)], np.uint8)
_UPPER = np.array([ord("A") <= i <= ord("Z") for i in range(256)])
_DIGIT = np.array([ord("0") <= i <= ord("9") for i in range(256)])
_PUNCTUATION = _NOT_ALNUM & ~w.GAP
# Words of the text view whose share differs between good and other
# documents by this many standard errors.
_TELLING = 4
# The weight of all unlabelled documents together, against the labelled ones.
_TAUGHT = 0.5


def _share(mark: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The share of marked bytes in each text."""
    total = np.concatenate([[0], np.cumsum(mark)])[bounds]
    return np.diff(total) / np.maximum(np.diff(bounds), 1)


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Views of the columns text, lang and source: for the text view the
    distinct word buckets of all documents and their bounds, for the page
    view one row of numbers per document."""
    data, bounds = w.packed(batch.column(0))
    n, size = len(bounds) - 1, np.diff(bounds)
    lower = _LOWER[data]
    starts, ends, cuts = w.spans(lower, bounds, _NOT_ALNUM)
    code = w.hashes(lower, starts, ends)
    doc, words = w.owner(cuts), np.diff(cuts)
    again = np.zeros(len(code), np.int64)
    again[1:] = (code[1:] == code[:-1]) & (doc[1:] == doc[:-1])
    again = np.bincount(doc, again, n) / np.maximum(words, 1)
    from_mark, to_mark, marks = w.spans(data, bounds, ~_PUNCTUATION)
    capitals = _share(_UPPER[data], bounds)
    keys = [
        doc.astype(np.uint64) << np.uint64(32) | code % np.uint64(BUCKETS - 2) + np.uint64(2),
        w.owner(marks).astype(np.uint64) << np.uint64(32) | w.hashes(data, from_mark, to_mark) % np.uint64(BUCKETS - 2) + np.uint64(2),
        np.flatnonzero(capitals > 0.3).astype(np.uint64) << np.uint64(32),
        np.flatnonzero(again > 0.1).astype(np.uint64) << np.uint64(32) | np.uint64(1),
    ]
    key = np.unique(np.concatenate(keys))
    bucket = (key & np.uint64(0xFFFFFFFF)).astype(np.int32)
    cut = np.searchsorted(key >> np.uint64(32), np.arange(n + 1))

    page = np.zeros((n, 8 + PLACES))
    page[:, 0] = np.log1p(size) / 10
    page[:, 1] = np.diff(cut) / np.maximum(words, 1)
    page[:, 2] = again
    page[:, 3] = np.minimum(10 * _share(_PUNCTUATION[data], bounds), 5)
    page[:, 4] = np.minimum(10 * _share(_DIGIT[data], bounds), 5)
    page[:, 5] = np.minimum(10 * capitals, 5)
    page[:, 6] = np.minimum(100 * _share(data == 0x0A, bounds), 5)
    page[:, 7] = np.minimum(size / np.maximum(words, 1) / 10, 5)
    for i in (1, 2):
        name, at = w.packed(batch.column(i).cast(pa.string()))
        place = w.hashes(name, at[:-1], at[1:]) % np.uint64(PLACES // 2) if len(name) else np.zeros(n, np.uint64)
        page[np.arange(n), 8 + (i - 1) * PLACES // 2 + place.astype(np.int64)] = 1
    return bucket, cut, page


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class _Sparse:
    """Rows of distinct columns with value 1."""

    def __init__(self, column: np.ndarray, cut: np.ndarray, width: int):
        self.column, self.row, self.n, self.width = column, w.owner(cut), len(cut) - 1, width

    def only(self, columns: np.ndarray) -> "_Sparse":
        """These sorted columns, numbered anew."""
        place = np.minimum(np.searchsorted(columns, self.column), max(len(columns) - 1, 0))
        kept = columns[place] == self.column if len(columns) else np.zeros(len(place), bool)
        part = _Sparse(place[kept], np.zeros(1, np.int64), len(columns))
        part.row, part.n = self.row[kept], self.n
        return part

    def dot(self, weight: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weight[self.column], self.n)

    def back(self, error: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, error[self.row], self.width)


class _Dense:
    def __init__(self, x: np.ndarray):
        self.x, self.n, self.width = x, *x.shape

    def dot(self, weight: np.ndarray) -> np.ndarray:
        return self.x @ weight

    def back(self, error: np.ndarray) -> np.ndarray:
        return error @ self.x


@dataclass
class Lesson:
    """A quadratic bound of the mean loss of ``n`` documents around the
    weights ``at``, as sums of slopes and curvatures."""

    at: np.ndarray
    n: float
    slope: np.ndarray
    curve: np.ndarray

    def add(self, x, label: np.ndarray, use: np.ndarray) -> None:
        """Take in the rows marked in ``use``. No weight's loss exceeds the
        bound, wherever the weights move: a row's curvature is the greatest
        that its loss can show on both sides, shared out over its columns."""
        score = x.dot(self.at[:-1]) + self.at[-1]
        error = (_sigmoid(score) - label) * use
        far = np.maximum(np.abs(score), 1e-6)
        bend = (_sigmoid(far) - 0.5) / far * (x.dot(np.ones(x.width)) + 1) * use
        self.n += use.sum()
        self.slope += np.append(x.back(error), error.sum())
        self.curve += np.append(x.back(bend), bend.sum())

    def pull(self, weight: np.ndarray) -> np.ndarray:
        return (self.slope + self.curve * (weight - self.at)) / max(self.n, 1)


def _lesson(weight: np.ndarray) -> Lesson:
    return Lesson(weight, 0, np.zeros(len(weight)), np.zeros(len(weight)))


def fit(x, label: np.ndarray, use: np.ndarray, ridge: float, steps: int = 200, lesson: Lesson | None = None) -> np.ndarray:
    """Logistic regression on the rows marked in ``use``, and on what a
    ``lesson`` adds, by Adam; the last weight is the intercept."""
    weight, mean, square = (np.zeros(x.width + 1) for _ in range(3))
    for t in range(1, steps + 1):
        error = (_sigmoid(x.dot(weight[:-1]) + weight[-1]) - label) * use / use.sum()
        slope = np.append(x.back(error) + ridge * weight[:-1], error.sum())
        if lesson:
            slope += _TAUGHT * lesson.pull(weight)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weight -= 0.2 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return weight


@dataclass
class QualityModel:
    """Weights of the two views and of their combination. ``text`` is None
    for a model that had no labels of both kinds: it keeps everything."""

    text: np.ndarray | None = None
    page: np.ndarray | None = None
    scale: np.ndarray | None = None  # slope and offset of each view
    mix: np.ndarray | None = None  # weight of each calibrated view, intercept

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability that a document is good: by text, by page, by both."""
        if self.text is None:
            return (np.ones(batch.num_rows),) * 3
        bucket, cut, page = features(batch)
        text = _Sparse(bucket, cut, BUCKETS).dot(self.text[:-1]) + self.text[-1]
        page = page @ self.page[:-1] + self.page[-1]
        views = np.stack([text, page], 1) * self.scale[0] + self.scale[1]
        both = np.clip(views, -20, 20) @ self.mix[:-1] + self.mix[-1]
        return _sigmoid(views[:, 0]), _sigmoid(views[:, 1]), _sigmoid(both)

    def score(self, docs: DataFrame, least: float = 0.5) -> DataFrame:
        """``doc_id``, the probabilities ``text_score``, ``page_score`` and
        ``score``, and ``kept`` (``score`` at least ``least``) of each row."""

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in w.slices(batches, 0, SLICE_BYTES):
                text, page, both = self.scores(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(3), pa.array(text), pa.array(page), pa.array(both), pa.array(both >= least)],
                    ["doc_id", "text_score", "page_score", "score", "kept"],
                )

        schema = "doc_id bigint, text_score double, page_score double, score double, kept boolean"
        return docs.select("text", "lang", "source", F.col("doc_id").cast("bigint")).mapInArrow(rows, schema)

    def accepted(self, docs: DataFrame, least: float = 0.5) -> DataFrame:
        """The rows of ``docs`` that :meth:`score` keeps, with all columns."""
        names = docs.columns

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in w.slices(batches, names.index("text"), SLICE_BYTES):
                view = batch.select(["text", "lang", "source"])
                yield batch.filter(pa.array(self.scores(view)[2] >= least))

        return docs.mapInArrow(rows, docs.schema)


def train(
    docs: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    sure: float = 0.98,
    max_labelled: int = 12_000,
    seed: int = 11,
) -> QualityModel:
    """Learn to tell good documents from poor or toxic ones.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``: a good document has
    quality 1 and toxic 0; rows with a NULL are ignored, and of rows that
    disagree on a document the worse counts. At most ``max_labelled`` labelled
    documents, chosen by a seeded hash of their id, are used as such; a fifth
    of them calibrate the views. All other documents are unlabelled ones, and
    each of the ``rounds`` reads them once. NULL texts are empty; a NULL
    ``lang`` or ``source`` is a value of its own; rows without a ``doc_id``
    are unlabelled.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    ).agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    chosen = known.orderBy(order, "doc_id").limit(max_labelled)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, 0, SLICE_BYTES):
            bucket, cut, page = features(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(3),
                    batch.column(4),
                    pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(bucket)),
                    pa.FixedSizeListArray.from_arrays(pa.array(page.ravel()), page.shape[1]).cast(pa.list_(pa.float64())),
                ],
                ["doc_id", "good", "bucket", "page"],
            )

    docs = docs.select("text", "lang", "source", F.col("doc_id").cast("bigint").alias("doc_id"))
    # The chosen ids are bounded by max_labelled.
    seen = docs.join(F.broadcast(chosen), "doc_id").select("text", "lang", "source", "doc_id", "good").mapInArrow(
        rows, "doc_id bigint, good boolean, bucket array<int>, page array<double>"
    )
    sample = seen.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id").combine_chunks()
    if not sample.num_rows:
        return QualityModel()
    labelled = sample["doc_id"].to_numpy()
    return _cotrain(sample, rounds, lambda *views: _teach(docs, labelled, sure, *views))


def _teach(docs: DataFrame, labelled: np.ndarray, sure: float, telling: np.ndarray, weights: list, scales: list) -> list[Lesson]:
    """What all documents but the ``labelled`` ones teach each view, where the
    other view is ``sure`` of their label."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lessons = [_lesson(x) for x in weights]
        for batch in w.slices(batches, 0, SLICE_BYTES):
            new = ~np.isin(batch.column(3).fill_null(-1).to_numpy(), labelled) | batch.column(3).is_null().to_numpy(zero_copy_only=False)
            bucket, cut, page = features(batch)
            views = _Sparse(bucket, cut, BUCKETS).only(telling), _Dense(page)
            chance = [_sigmoid((x.dot(v[:-1]) + v[-1]) * s[0] + s[1]) for x, v, s in zip(views, weights, scales, strict=True)]
            for x, lesson, told in zip(views, lessons, reversed(chance), strict=True):
                lesson.add(x, told > 0.5, new & (np.maximum(told, 1 - told) >= sure))
        for i, x in enumerate(lessons):
            yield pa.RecordBatch.from_pydict(
                {
                    "view": np.full(len(x.at) + 1, i),
                    "place": np.arange(len(x.at) + 1),
                    "slope": np.append(x.slope, x.n),
                    "curve": np.append(x.curve, 0.0),
                }
            )

    # One row per weight, however many documents there are.
    sums = docs.mapInArrow(rows, "view bigint, place bigint, slope double, curve double").groupBy("view", "place")
    sums = sums.agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).toArrow().sort_by([("view", "ascending"), ("place", "ascending")])
    slope, curve = sums["slope"].to_numpy(), sums["curve"].to_numpy()
    cut = len(weights[0]) + 1
    return [Lesson(v, a[-1], a[:-1], c[:-1]) for v, a, c in zip(weights, (slope[:cut], slope[cut:]), (curve[:cut], curve[cut:]), strict=True)]


def _cotrain(sample: pa.Table, rounds: int, teach: Callable[[np.ndarray, list, list], list[Lesson]]) -> QualityModel:
    label = sample["good"].chunk(0).to_numpy(zero_copy_only=False).astype(float)
    held = w.mix(sample["doc_id"].to_numpy().view(np.uint64)) % np.uint64(5) == 0
    first = ~held
    if min(label[first].sum(), (1 - label[first]).sum(), label[held].sum(), (1 - label[held]).sum()) < 1:
        return QualityModel()
    bucket = sample["bucket"].chunk(0)
    size = bucket.value_lengths().to_numpy()
    text = _Sparse(bucket.flatten().to_numpy(), np.concatenate([[0], np.cumsum(size)]), BUCKETS)
    telling = _telling(text, label, first)
    text = text.only(telling)
    page = _Dense(sample["page"].chunk(0).flatten().to_numpy().reshape(sample.num_rows, -1))
    views, ridge = (text, page), (1e-4, 1e-5)

    lessons = [None, None]
    for turn in range(rounds + 1):
        weights = [fit(x, label, first, r, lesson=told) for x, r, told in zip(views, ridge, lessons, strict=True)]
        raw = [x.dot(v[:-1]) + v[-1] for x, v in zip(views, weights, strict=True)]
        # Platt scaling on the documents held back.
        scales = [fit(_Dense(r[:, None]), label, held, 1e-4, 400) for r in raw]
        raw = [r * s[0] + s[1] for r, s in zip(raw, scales, strict=True)]
        if turn < rounds:
            lessons = teach(telling, weights, scales)
    mix = fit(_Dense(np.clip(np.stack(raw, 1), -20, 20)), label, held, 1e-4, 400)
    by_word = np.zeros(BUCKETS + 1)
    by_word[telling], by_word[-1] = weights[0][:-1], weights[0][-1]
    return QualityModel(by_word, weights[1], np.array(scales).T, mix)


def _telling(text: _Sparse, label: np.ndarray, use: np.ndarray) -> np.ndarray:
    """The words that occur more, or less, in good documents than chance
    explains; the others would only be learnt by heart."""
    n = np.array([(use * (1 - label)).sum(), (use * label).sum()])
    seen = np.stack([text.back(use * (1 - label)), text.back(use * label)])
    overall = (seen.sum(0) + 1) / (n.sum() + 2)
    error = np.sqrt(overall * (1 - overall) * (1 / n).sum())
    return np.flatnonzero(np.abs(seen[0] / n[0] - seen[1] / n[1]) >= _TELLING * error)
