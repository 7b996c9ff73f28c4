"""Find secrets in texts by patterns and by learnt formats.

Three patterns find credentials of known shape. Those labelled examples also
teach a grammar of each kind: their prefix tree is folded into a
probabilistic automaton by merging states whose continuations are
statistically compatible. Every other long token is then scored by how much
better such an automaton explains it than the corpus's ordinary tokens do.
"""
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import scratch_dir

KINDS = ("assign", "access", "hex")
_PATTERNS = (
    (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 12),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
# Tokens that a learnt format may claim.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_END = ""

SCHEMA = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the credentials that the patterns find, in code
    points; a match whose credential is too short is dropped."""
    return [
        (m.start(), kind, m.end())
        for kind, (pattern, group, least) in enumerate(_PATTERNS)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]


def shape(token: str) -> str:
    """Character classes: what a format fixes once its values are random."""
    return "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in token)


@dataclass
class Automaton:
    """``moves[state][symbol]`` is (next state, log probability)."""

    moves: list[dict[str, tuple[int, float]]]

    def score(self, symbols: str) -> float:
        """Mean log probability per symbol; unseen moves cost the most."""
        state, total = 0, 0.0
        for c in symbols:
            state, p = self.moves[state].get(c, (None, None))
            if state is None:
                return -math.inf
            total += p
        return (total + self.moves[state].get(_END, (0, -10.0))[1]) / (len(symbols) + 1)

    def path(self, symbols: str) -> Iterator[tuple[int, str]]:
        """The moves that a word takes; an unseen one leads to the start."""
        state = 0
        for c in symbols:
            yield state, c
            state = self.moves[state].get(c, (0, 0.0))[0]
        yield state, _END

    def weighed(self, taken: Counter) -> "Automaton":
        """The same states, with the moves that ``taken`` counts."""
        total = Counter()
        for (state, _), n in taken.items():
            total[state] += n
        moves = [{} for _ in self.moves]
        for (state, c), n in taken.items():
            moves[state][c] = (self.moves[state].get(c, (0, 0.0))[0], math.log(n / total[state]))
        return Automaton(moves)


def infer(examples: Counter, alpha: float = 0.05) -> Automaton:
    """Fold the prefix tree of counted examples into an automaton.

    States are visited from the root; each is merged into the first earlier
    one whose outgoing shares, and those of all states below, differ by no
    more than Hoeffding's bound at ``alpha``.
    """
    moves: list[dict[str, int]] = [{}]
    count: list[Counter] = [Counter()]
    for word, n in sorted(examples.items()):
        state = 0
        for c in word:
            count[state][c] += n
            if c not in moves[state]:
                moves[state][c] = len(moves)
                moves.append({})
                count.append(Counter())
            state = moves[state][c]
        count[state][_END] += n

    def compatible(p: int, q: int) -> bool:
        todo = [(p, q)]
        while todo:
            p, q = todo.pop()
            m, n = count[p].total(), count[q].total()
            if not m or not n:
                continue
            bound = math.sqrt(0.5 * math.log(2 / alpha)) * (m**-0.5 + n**-0.5)
            if any(abs(count[p][c] / m - count[q][c] / n) > bound for c in count[p].keys() | count[q].keys()):
                return False
            todo += [(moves[p][c], moves[q][c]) for c in moves[p].keys() & moves[q].keys() if moves[p][c] != moves[q][c]]
        return True

    def fold(into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            count[into] += count[state]
            for c, below in moves[state].items():
                if c not in moves[into]:
                    moves[into][c] = below
                elif moves[into][c] != below:
                    todo.append((moves[into][c], below))

    settled, edge = [0], [(0, c) for c in sorted(moves[0])]
    while edge:
        state, c = edge.pop(0)
        target = moves[state][c]
        if target in settled:
            continue
        for known in settled:
            if compatible(known, target):
                moves[state][c] = known
                fold(known, target)
                edge += [(known, x) for x in sorted(moves[known]) if (known, x) not in edge]
                break
        else:
            settled.append(target)
            edge += [(target, x) for x in sorted(moves[target])]
    order = {s: i for i, s in enumerate(settled)}
    return Automaton(
        [
            {c: (order.get(moves[s].get(c, 0), 0), math.log(n / count[s].total())) for c, n in count[s].items()}
            for s in settled
        ]
    )


@dataclass
class Formats:
    """Automata of the credential kinds and of ordinary tokens."""

    kinds: dict[str, Automaton]
    ordinary: Automaton | None
    margin: float

    def score(self, token: str) -> tuple[str, float]:
        """The kind that explains a token best, and its mean log-likelihood
        ratio to ordinary tokens."""
        symbols = shape(token)
        kind, best = max(((k, a.score(symbols)) for k, a in self.kinds.items()), key=lambda x: x[1], default=("", -math.inf))
        return kind, best - max(self.ordinary.score(symbols) if self.ordinary else -10.0, -10.0)


def learn_formats(docs: DataFrame, max_examples: int = 2_000, margin: float = 0.5) -> Formats:
    """Automata from the credentials that the patterns find in all of
    ``docs``, and from its other long tokens, as counted shapes.

    Shapes are counted over the whole corpus. Of a kind with more than
    ``max_examples``, a draw by hash and count gives the automaton's states;
    the moves between them are then counted over all of its shapes.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = defaultdict(Counter)
            for text in batch.column(0).to_pylist():
                taken = pattern_spans(text or "")
                for start, kind, end in taken:
                    value = _PATTERNS[kind][0].match(text, start, end)
                    seen[KINDS[kind]][shape(value[_PATTERNS[kind][1]])] += 1
                for start, end in _others(text or "", taken):
                    seen["ordinary"][shape(text[start:end])] += 1
            found = [(k, s, n) for k, c in seen.items() for s, n in c.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))],
                ["kind", "shape", "n"],
            )

    counted = docs.select("text").mapInArrow(rows, "kind string, shape string, n bigint").groupBy("kind", "shape").agg(F.sum("n").alias("n"))
    # Written once, so that the texts are not searched again for each kind.
    path = scratch_dir(docs.sparkSession, "shapes")
    counted.write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    # Priority sampling: what is drawn stands for the tokens, not the shapes.
    chance = (F.shiftrightunsigned(F.xxhash64("shape", F.lit(1)), 11) + 0.5) / 2.0**53
    kinds = {}
    for kind in (*KINDS, "ordinary"):
        shapes = counted.where(F.col("kind") == kind).select("shape", "n")
        drawn = shapes.withColumn("priority", F.col("n") / chance).orderBy(F.desc("priority"), "shape").limit(max_examples + 1).collect()
        if len(drawn) > max_examples:
            one = max(1.0, drawn.pop()["priority"])
            states = infer(Counter({r["shape"]: max(1, round(r["n"] / one)) for r in drawn}))
            kinds[kind] = states.weighed(_taken(shapes, states))
        elif drawn:
            kinds[kind] = infer(Counter({r["shape"]: r["n"] for r in drawn}))
    return Formats({k: a for k, a in kinds.items() if k != "ordinary"}, kinds.get("ordinary"), margin)


def _taken(shapes: DataFrame, automaton: Automaton) -> Counter:
    """How often all counted shapes take each move of an automaton."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = Counter()
        for batch in batches:
            for symbols, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for move in automaton.path(symbols):
                    taken[move] += n
        yield pa.RecordBatch.from_pydict(
            {
                "state": pa.array([s for s, _ in taken], pa.int64()),
                "symbol": pa.array([c for _, c in taken], pa.string()),
                "n": pa.array(taken.values(), pa.int64()),
            }
        )

    moves = shapes.mapInArrow(rows, "state bigint, symbol string, n bigint").groupBy("state", "symbol").agg(F.sum("n").alias("n"))
    return Counter({(r["state"], r["symbol"]): r["n"] for r in moves.collect()})


def _others(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Candidate tokens that touch no span found by a pattern."""
    taken = sorted((start, end) for start, _, end in taken)
    i = 0
    for m in CANDIDATE.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            yield m.span()


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """``doc_id`` and ``spans`` of each row: the secrets of its text by start.

    A span's ``kind`` is ``assign``, ``access`` or ``hex`` for the patterns,
    and that name with ``like-`` in front for a token that a learnt format
    explains better than ordinary ones by at least ``formats.margin``; its
    ``score`` is that log-likelihood ratio (NULL for patterns). Positions
    count code points, ends are exclusive. A NULL text has no spans. Rows may
    repeat a ``doc_id``; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, float]] = {}
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                taken = pattern_spans(text)
                spans = [(start, kind, KINDS[kind], end, None) for start, kind, end in taken]
                for start, end in _others(text, taken):
                    symbols = shape(text[start:end])
                    if symbols not in known:
                        if len(known) > 100_000:
                            known.clear()
                        known[symbols] = formats.score(symbols)
                    kind, score = known[symbols]
                    if score >= formats.margin:
                        spans.append((start, len(KINDS), f"like-{kind}", end, score))
                out.append([{"kind": k, "start": s, "end": e, "score": x} for s, _, k, e, x in sorted(spans, key=lambda s: s[:2])])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, SCHEMA)
