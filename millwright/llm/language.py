"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of letters is the product of its
letters' vectors, each rotated by its place in the run; a document is the sum over its
runs.  A language's prototype is the sum of its documents, and a text is given the
language whose prototype lies closest by cosine.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import bounded_sample, in_slices, record_batch, slices

DIMENSIONS = 1024
RUN = 3
UNKNOWN = "und"
_DOCUMENTS_AT_ONCE = 256
_RUNS_AT_ONCE = 8192  # distinct runs of letters whose vectors are held together


@functools.lru_cache(maxsize=1 << 15)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([code, 20]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A unit vector for each text (zero where it has no letter), and whether it has one.

    Letters are lower-cased; everything between words counts as a single gap.
    """
    joined = "\n".join(" " + (t or "").lower() + " " for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    document = np.cumsum(codes == 10)  # a text's own line breaks are told apart below
    own_breaks = np.array([(t or "").count("\n") for t in texts], np.int64)
    document = np.searchsorted(np.cumsum(own_breaks + 1), document, side="right")
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes, document = codes[keep], np.minimum(document[keep], len(texts) - 1)
    runs = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    whole = (document[:-2] == document[2:]) & (codes[1:-1] != 32)
    distinct, index = np.unique(runs[whole], return_inverse=True)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    owner = document[:-2][whole]
    for at in range(0, len(distinct), _RUNS_AT_ONCE):
        some = distinct[at:at + _RUNS_AT_ONCE]
        vectors = np.ones((len(some), DIMENSIONS), np.int8)
        for place in range(RUN):
            letters, which = np.unique((some >> (21 * (RUN - 1 - place))) & 0x1FFFFF, return_inverse=True)
            vectors *= np.stack([np.roll(_letter_vector(int(c)), RUN - 1 - place) for c in letters])[which]
        here = (index >= at) & (index < at + len(some))
        counts = np.bincount(owner[here] * len(some) + index[here] - at, minlength=len(texts) * len(some))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ vectors.astype(np.float32)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    found = np.bincount(document[codes != 32], minlength=len(texts)) > 0
    return out / np.where(length > 0, length, 1), found


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The closest language of each text and its cosine, cut to 0..1.  Texts without a
        letter get ``und`` and 0; of equally close languages the first by name wins."""
        labels, scores = [], []
        for part in slices([len(t or "") for t in texts], _DOCUMENTS_AT_ONCE):
            vectors, found = profiles(texts[part])
            if not self.languages:
                found[:] = False
                near = np.zeros((len(vectors), 1))
            else:
                near = vectors @ self.prototypes.T
            best = near.argmax(axis=1)
            labels += [self.languages[b] if f else UNKNOWN for b, f in zip(best, found)]
            scores.append(np.where(found, near[np.arange(len(best)), best].clip(0, 1), 0))
        return labels, np.concatenate(scores).astype(np.float64) if scores else np.empty(0)


def fit(docs: DataFrame, label_col: str = "lang", text_col: str = "text", max_documents: int = 20_000) -> LanguageModel:
    """Learn one prototype per language from at most about ``max_documents`` labelled rows.

    Rows with a NULL label or without a letter teach nothing; without any row the model
    knows no language and answers ``und``.
    """
    labelled = docs.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")).dropna()
    sample = bounded_sample(labelled, max_documents, "label", "text").repartition(16)

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for part in in_slices(batches, _DOCUMENTS_AT_ONCE):
            vectors, _ = profiles(part.column(1).to_pylist())
            for label, vector in zip(part.column(0).to_pylist(), vectors):
                sums[label] = sums.get(label, 0) + vector.astype(np.float64)
        schema = pa.schema([("label", pa.string()), ("total", pa.list_(pa.float64()))])
        yield record_batch(schema, list(sums), [v.tolist() for v in sums.values()])

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(run, "label string, total array<double>").collect():  # 16 rows a language
        totals[row.label] = totals.get(row.label, 0) + np.array(row.total)
    languages = tuple(sorted(k for k, v in totals.items() if np.linalg.norm(v) > 0))
    if not languages:
        return LanguageModel((), np.zeros((0, DIMENSIONS)))
    prototypes = np.stack([totals[k] / np.linalg.norm(totals[k]) for k in languages])
    return LanguageModel(languages, prototypes)


def predictor(model: LanguageModel):
    """The model as a column function of a text: a struct of ``lang_pred`` and ``score``."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        labels, scores = model.predict([t if isinstance(t, str) else None for t in text])
        return pd.DataFrame({"lang_pred": labels, "score": scores})

    return predict


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The input's columns plus ``lang_pred`` and ``score`` (replacing columns of those names)."""
    guess: Column = predictor(model)(F.col(text_col))
    own = [f"`{c}`" for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*own, guess.alias("_guess")).select(*own, "_guess.lang_pred", "_guess.score")
