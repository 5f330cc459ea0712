"""BPE encoding by forced boundaries, and decoding.

A pair of neighbouring bytes that occurs inside no vocabulary token can never be
merged across, so the text may be cut there for certain.  The resulting fragments are
encoded on their own and their ids concatenated.  Natural text repeats its fragments,
so each worker encodes a fragment once and then looks it up.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from millwright.llm.common import in_slices, record_batch

# White space beyond ASCII blanks: split patterns look past it, so such texts are not cut.
_RARE_BLANKS = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
_CACHED_FRAGMENTS = 300_000
_PLAIN_WORD = re.compile(rb" ?[A-Za-z]+")


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentEncoder:
    """Encodes texts as the tokenizer file at ``path`` does, without its special tokens
    being added; their strings inside a text are recognised as the library does."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            self.suffix = json.load(file)["model"].get("end_of_word_suffix") or ""
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        alphabet = _byte_alphabet()
        self.pieces = {i: bytes(alphabet[c] for c in token.removesuffix(self.suffix)) if token not in special
                       else token.encode() for token, i in self.tokenizer.get_vocab().items()}
        self.cuts = self._forced_cuts([p for i, p in self.pieces.items() if i not in special.values()])
        self.known: dict[bytes, bytes] = {}
        # how a plain word looks once normalised and split, which the model alone can then encode
        shapes = [lambda word: word.replace(" ", "\u0120"), lambda word: word.strip().lower()]
        self.shape = next((shape for shape in shapes if all(
            self._model_ids(shape(word)) == self._library_ids([word])[0]
            for word in ("Plain", " Words", "lettering", " a", "Unsplittable"))), None)

    def _forced_cuts(self, pieces: list[bytes]) -> np.ndarray:
        """For each pair of bytes (first * 256 + second): may the text be cut between them?

        Beyond the pair being in no token, a cut must leave the split into words as it is:
        not after a blank (patterns look ahead there), not beside an apostrophe
        (contractions), not inside a character.  Where the tokenizer also normalises text
        or marks word ends, only cuts between a word and what is clearly not part of it remain.
        """
        first, second = np.divmod(np.arange(1 << 16), 256)
        joined = np.zeros(1 << 16, bool)
        for piece in pieces:
            codes = np.frombuffer(piece, np.uint8).astype(np.int64)
            joined[codes[:-1] * 256 + codes[1:]] = True
        blank = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
        cut = ~blank[first] & (first != ord("'")) & (second != ord("'"))
        if not self.suffix and self.tokenizer.normalizer is None:
            return cut & ~joined & ((second < 0x80) | (second >= 0xC0))
        letter = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
        digit = np.isin(np.arange(256), list(b"0123456789"))
        mark = (np.arange(256) > 32) & (np.arange(256) < 127) & ~letter & ~digit
        lower = np.arange(256) + 32 * (letter & (np.arange(256) < 96))
        return cut & ~joined[lower[first] * 256 + lower[second]] & (
            blank[second] | mark[first] & (letter | digit)[second] | (letter | digit)[first] & mark[second])

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_ids(self, word: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def encode_short(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        """The ids of short texts, each encoded as it is; plain words by the model alone."""
        found = {f: self._model_ids(self.shape(f.decode())) for f in fragments if self.shape and _PLAIN_WORD.fullmatch(f)}
        others = [f for f in fragments if f not in found]
        found.update(zip(others, self._library_ids([f.decode() for f in others])))
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.special.search(text) or _RARE_BLANKS.search(text):
            return self._library_ids([text])[0]
        data = text.encode()
        codes = np.frombuffer(data, np.uint8)
        ends = (np.flatnonzero(self.cuts[codes[:-1].astype(np.uint16) * np.uint16(256) + codes[1:]]) + 1).tolist()
        fragments = [data[i:j] for i, j in zip([0, *ends], [*ends, len(data)])]
        try:
            return b"".join(map(self.known.__getitem__, fragments))
        except KeyError:
            new = [f for f in set(fragments) if f not in self.known]
        if len(self.known) + len(new) > _CACHED_FRAGMENTS:
            self.known.clear()
            new = list(set(fragments))
        self.known.update(self.encode_short(new))
        return b"".join(map(self.known.__getitem__, fragments))

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; bytes that form no character become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.cache
def encoder(path: str) -> FragmentEncoder:
    """One encoder per worker process and file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return FragmentEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of each whole text: the id column, ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers).

    A NULL text counts as empty and has no tokens; NULL and repeated ids are passed
    through row by row; other input columns are left out; an empty table gives an empty table.
    ``tokenizer_path`` must exist on every worker.
    """
    narrow = docs.select(id_col, text_col)
    out = narrow.select(id_col).selectExpr("*", "0L AS n_tokens", "X'' AS ids").schema
    types = _arrow_schema(narrow, id_col, [("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches):
        encode = encoder(tokenizer_path).encode
        for part in in_slices(batches, 1000):
            ids = [encode(text) if text else b"" for text in part.column(1).to_pylist()]
            yield record_batch(types, part.column(0), [len(i) // 4 for i in ids], ids)

    return narrow.mapInArrow(run, out)


def decode_documents(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """The inverse of :func:`encode_documents`: its columns plus ``text``."""
    narrow = encoded.select(id_col, "n_tokens", "ids")
    types = _arrow_schema(narrow, id_col, [("n_tokens", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def run(batches):
        decode = encoder(tokenizer_path).decode
        for part in in_slices(batches, 1000):
            yield record_batch(types, *part.columns, [decode(i) if i else "" for i in part.column(2).to_pylist()])

    return narrow.mapInArrow(run, narrow.selectExpr("*", "'' AS text").schema)


def _arrow_schema(df: DataFrame, id_col: str, more: list[tuple[str, pa.DataType]]) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.schema([(id_col, to_arrow_type(df.schema[id_col].dataType)), *more])
