"""Find credentials in texts by fixed rules and a convolutional network.

The rules name what is surely a secret.  They also label the corpus: every long token
with a digit is a candidate, and those that the rules found teach a network over the
candidate's characters and its surroundings what secrets look like.  It then adds
candidates that no rule covers whole.  Each example is learnt twice, the second time without
its surroundings, so that the token itself must give it away.

The network starts from a few thousand examples and then learns from all of the corpus:
groups of examples each teach a copy of it, and the copies are averaged.  Its threshold
comes from the fifth of all examples that it has not learnt from: the highest that still
finds the wanted share of known secrets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import text_slices
from .convnet import ConvNet

#: Kinds of secrets in the order that breaks ties: pattern, group whose length counts, least length.
RULES = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNT = "learnt"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{16,}")
#: Whatever a rule or the candidate pattern finds holds one of these.
WORTH_READING = (r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}|[0-9][A-Za-z0-9+/_.=-]{7}|[A-Za-z0-9+/_.=-]{7}[0-9]")
CONTEXT = 16


@dataclass(frozen=True)
class Training:
    """``examples``: candidates of each label to start from, at most.  ``recall``: share
    of known secrets that the threshold must find.  Below ``least`` known secrets
    nothing is learnt and only the rules hold.  ``passes``: how often all examples are
    learnt after the start, in groups of about ``group``."""

    examples: int = 3000
    recall: float = 0.98
    least: int = 30
    passes: int = 2
    group: int = 50_000
    rate: float = 0.005


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything the rules find, in order."""
    order = list(RULES)
    found = [(*m.span(), kind) for kind, (pattern, group, least) in RULES.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], order.index(s[2])))


def candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, bool]]:
    """Start and end of every candidate, and whether a rule found part of it."""
    return [(*m.span(), any(a < m.end() and m.start() < b for a, b, _ in known)) for m in CANDIDATE.finditer(text)]


def characters(text: str, start: int, end: int, context: int = CONTEXT) -> bytes:
    """Network input: the surroundings and the token, apart from each other, with one
    symbol for each character."""
    around = (text[max(0, start - context):start], text[start:end], text[end:end + context])
    return b"\x01".join(part.encode("latin-1", "replace").translate(_SYMBOLS) for part in around)


#: Characters beyond ASCII count alike; 0 is padding and 1 parts the token from its surroundings.
_SYMBOLS = bytes(min(max(b, 2), 127) for b in range(256))


class SecretModel:
    def __init__(self, examples: list[bytes], labels: np.ndarray, training: Training):
        self.net, self.threshold = None, 0.0
        if min(labels.sum(), (~labels).sum()) < training.least:
            return
        held = np.zeros(len(labels), bool)
        for label in (True, False):
            held[np.flatnonzero(labels == label)[::5]] = True
        self.net = ConvNet(128, dim=8, filters=16, widths=(1, 3, 5))
        self.net.train(_twice([e for e, h in zip(examples, held) if not h]), np.tile(labels[~held], 2), epochs=8)
        logits = self.net.score_texts([_matrix(e) for e, h in zip(examples, held) if h])
        self.threshold = float(np.quantile(logits[labels[held]], 1 - training.recall, method="lower"))

    def secret(self, examples: list[bytes]) -> np.ndarray:
        """Whether each candidate is a secret."""
        if self.net is None or not examples:
            return np.zeros(len(examples), bool)
        return self.net.score_texts([_matrix(e) for e in examples]) >= self.threshold


def _matrix(example: bytes) -> np.ndarray:
    return np.frombuffer(example, np.uint8).astype(np.int32)[:, None]


def _twice(examples: list[bytes]) -> list[np.ndarray]:
    """Network input of all examples, then of all again without their surroundings."""
    return [_matrix(e) for e in examples] + [_matrix(b"\x01" + e.split(b"\x01")[1] + b"\x01") for e in examples]


def _learn_all(net: ConvNet, examples: DataFrame, groups: int, share: float, training: Training) -> ConvNet:
    """Teach ``net`` all ``examples`` (place, known, example): each group teaches a copy, and their average goes on.
    Groups and their order follow from the examples alone, so the same corpus always teaches the same."""
    grouped = examples.groupBy(F.pmod(F.col("place"), F.lit(groups)).alias("part"))
    for _ in range(training.passes):
        start = examples.sparkSession.sparkContext.broadcast(net)

        def learn(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("place", "ascending"), ("known", "ascending"), ("example", "ascending")])
            labels = np.tile(rows["known"].to_numpy(), 2)
            copied = start.value.with_weights(start.value.weights)
            copied.train(_twice(rows["example"].to_pylist()), labels, epochs=1, rate=training.rate, share=share)
            return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "n": pa.array([len(rows)], pa.int64()),
                             "weights": pa.array([copied.weights.astype("<f4").tobytes()], pa.binary())})

        # about 9 KB for each group of examples
        taught = sorted(grouped.applyInArrow(learn, "part long, n long, weights binary").collect(), key=lambda r: r.part)
        net = net.with_weights(np.average([np.frombuffer(r.weights, "<f4") for r in taught], axis=0, weights=[r.n for r in taught]))
    return net


def _threshold(net: ConvNet, secrets: DataFrame, recall: float) -> float:
    """The highest score, to a thousandth, that finds the wanted share of ``secrets`` (example)."""
    shared = secrets.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = shared.value.score_texts([_matrix(e) for e in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(logits * 1000).astype(np.int64))], ["score"])

    counts = sorted(secrets.select("example").mapInArrow(score, "score long").groupBy("score").count().collect())
    scores, numbers = np.array(counts).T
    missed = np.cumsum(numbers) - numbers  # below each score
    return float(scores[missed <= (1 - recall) * numbers.sum()][-1]) / 1000


def train_secrets(docs: DataFrame, training: Training = Training()) -> SecretModel:
    """Learn from what the rules find in ``docs`` (text).  Every candidate counts, equal ones once:
    four fifths teach the network and the rest sets its threshold."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = {(c, characters(t, a, b)) for t in texts.filter(pc.match_substring_regex(texts, WORTH_READING)).to_pylist()
                     for a, b, c in candidates(t, rule_spans(t))}
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found]), pa.array([f[1] for f in found], pa.binary())],
                                                 ["known", "example"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(label, "known boolean, example binary").distinct()
    found = found.select(F.xxhash64("example").alias("place"), "known", "example").persist()
    held = F.crc32("example") % 5 == 0
    learn = found.where(~held)
    # the start: at most `examples` short rows of each label, those with the smallest hash
    rows = [r for known in (True, False)
            for r in learn.where(F.col("known") == known).orderBy("place", "example").limit(training.examples).collect()]
    rows.sort(key=lambda r: (r.place, r.known))
    model = SecretModel([bytes(r.example) for r in rows], np.array([r.known for r in rows], bool), training)
    secrets = found.where(held & F.col("known"))
    if model.net is not None:
        n, known = learn.agg(F.count(F.lit(1)), F.count_if("known")).first()
        model.net = _learn_all(model.net, learn, -(-n // training.group), known / n, training)
        if not secrets.isEmpty():
            model.threshold = _threshold(model.net, secrets, training.recall)
    found.unpersist()
    return model


def _all_spans(texts: pa.Array, model: SecretModel) -> dict[int, tuple[list, list]]:
    """For texts with any: spans by the rules, and all spans in order."""
    found, examples, owners = {}, [], []
    for i in np.flatnonzero(pc.match_substring_regex(texts, WORTH_READING).to_numpy(zero_copy_only=False)).tolist():
        text = texts[i].as_py()
        known = rule_spans(text)
        if known:
            found[i] = (known, list(known))
        for start, end, _ in candidates(text, known):
            if not any(a <= start and end <= b for a, b, _ in known):
                examples.append(characters(text, start, end))
                owners.append((i, (start, end, LEARNT)))
    for (i, span), secret in zip(owners, model.secret(examples)):
        if secret:
            found.setdefault(i, ([], []))[1].append(span)
    order = [*RULES, LEARNT]
    return {i: (known, sorted(spans, key=lambda s: (s[0], order.index(s[2])))) for i, (known, spans) in found.items()}


def _written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Spans of secrets in the whole texts of ``docs`` (doc_id, text), one row for each row.

    A span is ``kind:start:end`` in characters, the end excluded; ``base_sha256`` digests
    those of the rules.  Null and empty texts have none; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = _all_spans(texts, shared.value)
            out = [found.get(i, ([], [])) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), *(pa.array([sum(s[2] == kind for s in known) for known, _ in out], pa.int64()) for kind in RULES),
                pa.array([hashlib.sha256(_written(known).encode()).hexdigest() for known, _ in out], pa.string()),
                pa.array([_written(spans) for _, spans in out], pa.string())], [c.split()[0] for c in FOUND.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FOUND)


def redact_secrets(docs: DataFrame, model: SecretModel, mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mark``."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = _all_spans(texts, shared.value)
            if found:
                column = rows.column(place).to_pylist()
                for i, (_, spans) in found.items():
                    text, done, parts = column[i], 0, []
                    for start, end, _ in spans:
                        if start >= done:
                            parts += [text[done:start], mark]
                        done = max(done, end)
                    column[i] = "".join([*parts, text[done:]])
                rows = rows.set_column(place, rows.schema.field(place), pa.array(column, rows.schema.field(place).type))
            yield rows

    return docs.mapInArrow(run, docs.schema)
