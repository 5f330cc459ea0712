"""Text quality by a factorisation machine.

Features are hashed words, statistics of the text's structure, and numeric metadata
columns.  Besides a weight, every feature has a short vector; the product of two
features' vectors is the weight of their meeting in one text.  The sum over all pairs
equals half of (square of the sum - sum of the squares), so scoring takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import bounded_sample, in_slices, record_batch, slices, word_hashes

WORDS = 1 << 16
_DOCUMENTS_AT_ONCE = 512
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b" \t\r\v\f", b"\n", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                b"abcdefghijklmnopqrstuvwxyz", b".,;:?'\"()-", b"!", b"#$%&*@^~+=<>_\\/", b"|{}[]`"), 1):
    _KINDS[list(_bytes)] = _kind
STRUCTURE = 16


def _structure(text: bytes) -> list[float]:
    """Shares of kinds of bytes, sizes of words and lines, and how much repeats."""
    size = max(1, len(text))
    share = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=10) / size
    lines = text.split(b"\n")
    words = text.split()
    count = max(1, len(words))
    return [*share, np.log1p(len(text)) / 10, len(text) / count / 20, np.log1p(len(text) / len(lines)) / 10,
            1 - len(set(lines)) / len(lines), 1 - len(set(words)) / count, 1.0 if not words else 0.0]


def features(texts: list[str | None], metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each text's features start."""
    data = [(t or "").encode() for t in texts]
    hashes, document = word_hashes([d.lower() for d in data], _SEPARATOR)
    keys, counts = np.unique(document * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64), return_counts=True)
    owner, value = keys // WORDS, np.log1p(counts)
    norm = np.sqrt(np.bincount(owner, value ** 2, minlength=len(texts)))
    dense = np.concatenate([np.array([_structure(d) for d in data]).reshape(len(texts), STRUCTURE), metadata], axis=1)
    width = dense.shape[1]
    numbers = np.concatenate([keys % WORDS, np.tile(WORDS + np.arange(width), len(texts))])
    values = np.concatenate([value / norm[owner], dense.ravel()])
    owner = np.concatenate([owner, np.repeat(np.arange(len(texts)), width)])
    order = np.argsort(owner, kind="stable")
    return (numbers[order].astype(np.int32), values[order].astype(np.float32),
            np.searchsorted(owner[order], np.arange(len(texts))))


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = field(default=())

    def logits(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        scaled = self.vectors[numbers] * values[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled * scaled, starts)
        return self.bias + np.add.reduceat(self.weights[numbers] * values, starts) + (
            0.5 * (total * total - squares).sum(axis=1))

    def score(self, texts: list[str | None], metadata: np.ndarray) -> np.ndarray:
        """The probability of label 1 of each text."""
        parts = [1 / (1 + np.exp(-self.logits(*features(texts[part], metadata[part])).astype(np.float64)))
                 for part in slices([len(t or "") for t in texts], _DOCUMENTS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.empty(0)


def _numbers(batch: pa.RecordBatch, first: int) -> np.ndarray:
    """Metadata columns on a log scale; NULL and NaN count as 0."""
    columns = [np.nan_to_num(c.cast(pa.float64()).to_numpy(zero_copy_only=False).astype(np.float64))
               for c in batch.columns[first:]]
    stacked = np.stack(columns, axis=1) if columns else np.zeros((batch.num_rows, 0))
    return np.sign(stacked) * np.log1p(np.abs(stacked)) / 10


def fit(labelled: DataFrame, label_col: str = "quality", text_col: str = "text", metadata: tuple[str, ...] = (),
        max_documents: int = 12_000, rank: int = 8, epochs: int = 12, rate: float = 0.05,
        decay: float = 1e-5, id_col: str = "doc_id") -> QualityModel:
    """Learn from at most about ``max_documents`` labelled rows (labels 0 and 1).

    Rows with a NULL label are left out.  The rows are chosen by their ids, so that copies of
    a text are not taken all together.  Only the sample's features reach the driver,
    where adaptive gradient steps fit the model; without rows every text scores 0.5.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("_label"), F.col(text_col).alias("_text"), *metadata, F.col(id_col).alias("_id"))
    sample = bounded_sample(rows, max_documents, "_id").drop("_id").repartition(16)
    schema = pa.schema([("label", pa.int32()), ("numbers", pa.binary()), ("values", pa.binary())])

    def run(batches):
        for part in in_slices(batches, _DOCUMENTS_AT_ONCE):
            numbers, values, starts = features(part.column(1).to_pylist(), _numbers(part, 2))
            yield record_batch(schema, part.column(0), [n.tobytes() for n in np.split(numbers, starts[1:])],
                               [v.tobytes() for v in np.split(values, starts[1:])])

    data = sample.mapInArrow(run, "label int, numbers binary, values binary").collect()
    data.sort(key=lambda r: (r.numbers, r.values, r.label))  # the same model whatever order the rows came in
    size = WORDS + STRUCTURE + len(metadata)
    random = np.random.default_rng(7)
    model = QualityModel(0.0, np.zeros(size, np.float32), random.normal(0, 0.01, (size, rank)).astype(np.float32), metadata)
    if not data:
        model.vectors[:] = 0
        return model
    labels = np.array([r.label for r in data], np.float32)
    numbers = [np.frombuffer(r.numbers, np.int32) for r in data]
    values = [np.frombuffer(r["values"], np.float32) for r in data]
    seen_w, seen_v, seen_b = np.full(size, 1e-6, np.float32), np.full((size, rank), 1e-6, np.float32), 1e-6
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(data)), max(1, len(data) // 64)):
            n, x = np.concatenate([numbers[i] for i in batch]), np.concatenate([values[i] for i in batch])
            sizes = np.array([len(numbers[i]) for i in batch])
            starts = np.cumsum(sizes) - sizes
            error = (1 / (1 + np.exp(-model.logits(n, x, starts))) - labels[batch]) / len(batch)
            scaled = model.vectors[n] * x[:, None]
            slope = np.repeat(error, sizes) * x
            pull = slope[:, None] * (np.repeat(np.add.reduceat(scaled, starts), sizes, axis=0) - scaled)
            used, place = np.unique(n, return_inverse=True)
            step_w = np.bincount(place, slope).astype(np.float32) + decay * model.weights[used]
            step_v = np.stack([np.bincount(place, pull[:, k]) for k in range(rank)], axis=1) + decay * model.vectors[used]
            seen_w[used] += step_w ** 2
            seen_v[used] += step_v ** 2
            seen_b += float(error.sum()) ** 2
            model.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            model.vectors[used] -= (rate * step_v / np.sqrt(seen_v[used])).astype(np.float32)
            model.bias -= rate * float(error.sum()) / seen_b ** 0.5
    return model


def score_documents(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The input's columns plus ``score`` (replacing a column of that name): the probability
    that a reader would call the text good.  NULL and empty texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series, *metadata: pd.Series) -> pd.Series:
        batch = pa.record_batch([pa.array(m, from_pandas=True) for m in (text, *metadata)],
                                names=[str(i) for i in range(len(metadata) + 1)])
        return pd.Series(shared.value.score([t if isinstance(t, str) else None for t in text], _numbers(batch, 1)))

    own = [f"`{c}`" for c in docs.columns if c != "score"]
    return docs.select(*own, score(text_col, *model.metadata).alias("score"))
