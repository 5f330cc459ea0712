"""Alignment of two tokenizers: which tokens of one cover the bytes of which tokens of the other.

Where tokens of both end at the same byte, a group of tokens closes; two tokens are linked when their
bytes overlap.  Long texts are cut into ranges of bytes that are aligned on their own.  A range gives a
fragment: an open beginning, whose group started before it, closed groups, and an open end.  Joining
neighbouring fragments closes the group between them, and it does not matter in which order joins are
made, so the fragments of a very long document are put together as a tree, over many tasks.

No token of either side reaches from a word into the blank after it.  A blank and its word are thus
encoded on their own: each task does so once and looks the word up from then on.  The ids of every text
are stored, since the links of all texts have to be counted before any text can be compared with them.
"""

from __future__ import annotations

import functools
import itertools
import os
import pickle
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millwright.llm.common import in_slices, record_batch, stored
from millwright.llm.tokens import FragmentEncoder

_KNOWN_WORDS = 400_000
_SECOND = 1 << 31  # marks ids of the second tokenizer
_JOINED = 8  # fragments that one step of the tree puts together


@dataclass
class Tokens:
    """Consecutive tokens of both tokenizers, each with the byte at which it ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in zip(self.parts(), other.parts())))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_ends, self.b, self.b_ends

    def split(self, byte: int) -> tuple[Tokens, Tokens]:
        """The tokens that end up to ``byte``, and those after it."""
        i, j = np.searchsorted(self.a_ends, byte, "right"), np.searchsorted(self.b_ends, byte, "right")
        return (Tokens(self.a[:i], self.a_ends[:i], self.b[:j], self.b_ends[:j]),
                Tokens(self.a[i:], self.a_ends[i:], self.b[j:], self.b_ends[j:]))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each link as a pair of ids (a * 2^32 + b), and the byte at which it ends.

        Between two neighbouring ends lies one token of each side: exactly one link.
        """
        ends = np.sort(np.concatenate([self.a_ends, self.b_ends]), kind="stable")  # merges two sorted runs
        ends = ends[np.append(True, ends[1:] != ends[:-1])] if len(ends) else ends
        return (self.a[np.searchsorted(self.a_ends, ends)] << 32) + self.b[np.searchsorted(self.b_ends, ends)], ends

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token as text with the separator after it, in the order of the groups, first side before
        second; and for each token of the first side whether it is the last one of its group there."""
        if not len(self.a):
            return np.empty(0, "S1"), np.zeros(0, bool)
        a_last = self.b_ends[np.searchsorted(self.b_ends, self.a_ends)] == self.a_ends
        b_last = self.a_ends[np.searchsorted(self.a_ends, self.b_ends)] == self.b_ends
        a_upto, b_upto = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        size = max(1 << 16, 1 << int(max(self.a.max(), self.b.max())).bit_length())
        texts = np.empty(len(self.a) + len(self.b), np.int64)
        texts[np.arange(len(self.a)) + np.append(0, b_upto)[a_group]] = self.a + a_last * size
        texts[np.arange(len(self.b)) + a_upto[b_group]] = self.b + b_last * 2 * size
        return _id_texts(size)[texts], a_last


@dataclass
class Aligned:
    """Closed groups: their texts, and how often each pair of ids is linked in them."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def __add__(self, other: Aligned) -> Aligned:
        pairs, counts = merge_counts([self.pairs, other.pairs], [self.counts, other.counts])
        return Aligned(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups,
                       ";".join(filter(None, (self.groups, other.groups))), pairs, counts)


@dataclass
class Fragment:
    """A range of bytes; ``right`` is None while no group closes in it, and all its tokens are ``left``."""

    left: Tokens
    closed: Aligned
    right: Tokens | None

    def __add__(self, other: Fragment) -> Fragment:
        if self.right is None:
            return Fragment(self.left + other.left, other.closed, other.right)
        if other.right is None:
            return Fragment(self.left, self.closed, self.right + other.left)
        return Fragment(self.left, self.closed + close(self.right + other.left) + other.closed, other.right)


def _pack(piece: Fragment) -> bytes:
    closed = piece.closed
    return pickle.dumps((piece.left.parts(), (closed.n_a, closed.n_b, closed.n_groups, closed.groups, closed.pairs, closed.counts),
                         piece.right and piece.right.parts()))


def _unpack(data: bytes) -> Fragment:
    left, closed, right = pickle.loads(data)
    return Fragment(Tokens(*left), Aligned(*closed), right and Tokens(*right))


def merge_counts(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order, with the sums of their counts."""
    keys, where = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64)


@functools.cache
def _id_texts(size: int) -> np.ndarray:
    """Each id followed by a comma, then each followed by a bar, then each by a semicolon."""
    return np.array([f"{i}{separator}" for separator in ",|;" for i in range(size)], "S")


def _joined(tokens: np.ndarray) -> str:
    """Tokens as texts put together, without the last separator; numpy fills short texts up with zeros."""
    return tokens.tobytes().translate(None, b"\0")[:-1].decode()


def close(tokens: Tokens) -> Aligned:
    """Align tokens that begin and end together."""
    if not len(tokens.a):
        return Aligned()
    groups, last = tokens.groups()
    pairs, counts = np.unique(tokens.links()[0], return_counts=True)
    return Aligned(len(tokens.a), len(tokens.b), int(last.sum()), _joined(groups), pairs, counts)


def fragment(tokens: Tokens) -> Fragment:
    """Align one range of bytes of a longer text."""
    shared = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(shared):
        return Fragment(tokens, Aligned(), None)
    left, rest = tokens.split(shared[0])
    inside, right = rest.split(shared[-1])
    return Fragment(left, close(inside), right)


class TokenizerPair:
    """Byte-level BPE at ``a_path`` (read with a blank before the text) and sentence pieces at ``b_path``
    (which add that blank).  Special-token strings inside texts are plain text."""

    def __init__(self, a_path: str, b_path: str):
        self.a = FragmentEncoder(a_path)
        self.a.tokenizer.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a_bytes = [self.a.pieces.get(i, b"") for i in range(max(self.a.pieces) + 1)]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode()
                        for i in range(self.b.vocab_size()) for p in [self.b.id_to_piece(i)]]
        self.blank = [self.b.piece_to_id("\u2581")]
        # ids are stored in as few bytes as the vocabulary needs
        self.kinds = [np.min_scalar_type(len(known)) for known in (self.a_bytes, self.b_bytes)]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in known]) for known in (self.a_bytes, self.b_bytes))

        # A word ends before a blank that no piece joins to what is in front of it, be it a letter
        # or the blank that the second tokenizer puts before every text.
        spelled = "\0".join(p.decode("utf-8", "replace") for p in self.b_bytes)
        ends = "".join(c for c in " \n\t" if not re.search(rf"[^\s\0]{c}" if c == " " else rf"[^\s\0]{c}| {c}", spelled))
        self.words = re.compile(rf"\s*+(?:\S++(?:[^\S{ends}]\s*+)?+)++|\s++")

    def encode(self, texts: list[str], joined: bool = False) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each side the ids of all texts, one after another, and how many each text has.

        Each text is encoded as it stands after another one.  Where a side does not give the bytes
        back, both have no ids.  ``joined`` says that all are words that end in no blank: the first
        tokenizer then reads them as one text, which is faster.
        """
        data = [t.encode() for t in texts]
        whole = b"".join(data)
        inner = self.b.encode([t[1:] if t[:1] == " " else t for t in texts], num_threads=1)
        # the second tokenizer puts a blank before its texts, unless they are empty
        b = [self.blank if t == " " else ids if t[:1] == " " else ids[1:] for t, ids in zip(texts, inner)]
        b_ids, n_b = list(itertools.chain.from_iterable(b)), np.fromiter(map(len, b), np.int64, len(b))
        b_good = b"".join(map(self.b_bytes.__getitem__, b_ids)) == whole
        if joined and b_good:
            ids = np.frombuffer(self.a.encode_short([whole])[whole], "<u4").astype(np.int64)
            ends, text_ends = np.cumsum(self.a_lengths[ids]), np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
            upto = np.searchsorted(ends, text_ends, "right")
            if b"".join(map(self.a_bytes.__getitem__, ids.tolist())) == whole and np.array_equal(np.append(0, ends)[upto], text_ends):
                return (ids, np.diff(upto, prepend=0)), (np.array(b_ids, np.int64), n_b)
        known = self.a.encode_short(data)
        a = [np.frombuffer(known[d], "<u4").tolist() for d in data]
        good = [b"".join(map(self.a_bytes.__getitem__, x)) == d == b"".join(map(self.b_bytes.__getitem__, y))
                for x, y, d in zip(a, b, data)]
        return tuple((np.array(list(itertools.chain.from_iterable(x for x, g in zip(side, good) if g)), np.int64),
                      np.array([len(x) * g for x, g in zip(side, good)], np.int64)) for side in (a, b))

    def tokens(self, a: np.ndarray, b: np.ndarray, a_start: int = 0, b_start: int = 0) -> Tokens:
        return Tokens(a, a_start + np.cumsum(self.a_lengths[a]), b, b_start + np.cumsum(self.b_lengths[b]))

    def unpack(self, a: pa.Array, b: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Stored ids of several texts as the tokens of one, and how many each text has on either side.

        Texts begin and end with groups, so aligning them together links nothing across them.
        """
        ids = [np.frombuffer(b"".join(side.to_pylist()), kind).astype(np.int64) for side, kind in zip((a, b), self.kinds)]
        counts = [pc.binary_length(side).to_numpy(zero_copy_only=False) // kind.itemsize for side, kind in zip((a, b), self.kinds)]
        return self.tokens(*ids), *counts


@functools.cache
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    """One pair per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenizerPair(a_path, b_path)


def _packed(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.int64)


def _ranges(texts: DataFrame, paths: tuple[str, str], range_bytes: int) -> DataFrame:
    """The ids of long texts (row, text), one row per range of bytes, stored."""
    kinds = pa.schema([*[(c, pa.int64()) for c in ("row", "part", "parts", "a_start", "b_start")], ("a", pa.binary()), ("b", pa.binary())])

    def run(batches):
        pair = tokenizer_pair(*paths)
        for batch in in_slices(batches, 50):
            rows = []
            for row, text in zip(*(c.to_pylist() for c in batch.columns)):
                (a, _), (b, _) = pair.encode([" " + text])
                tokens = pair.tokens(a, b)
                parts, a_start, b_start = max(1, -(-int(tokens.a_ends[-1]) // range_bytes)) if len(a) else 1, 0, 0
                for part in range(parts):
                    here, tokens = tokens.split((part + 1) * range_bytes)
                    rows.append((row, part, parts, a_start, b_start, _packed(here.a), _packed(here.b)))
                    a_start = int(here.a_ends[-1]) if len(here.a) else a_start
                    b_start = int(here.b_ends[-1]) if len(here.b) else b_start
            yield record_batch(kinds, *(zip(*rows) if rows else [[]] * len(kinds)))

    return stored(texts.mapInArrow(run, "row long, part long, parts long, a_start long, b_start long, a binary, b binary"), "encoded-ranges")


def _join_ranges(ranges: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """``(row, aligned)`` per text: each range aligned on its own, then joined as a tree."""
    most = ranges.agg(F.max("parts")).first()[0] or 1
    kinds = pa.schema([("row", pa.int64()), ("part", pa.int64()), ("aligned", pa.binary())])

    def align(batches):
        pair = tokenizer_pair(*paths)
        for batch in in_slices(batches, 50):
            row, part, *columns = batch.columns
            yield record_batch(kinds, row, part, [_pack(fragment(pair.tokens(_ids(a), _ids(b), *starts)))
                                                  for a, b, *starts in zip(*(c.to_pylist() for c in columns))])

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        pieces = (_unpack(x) for x in rows.column("aligned").to_pylist())
        joined = functools.reduce(Fragment.__add__, pieces)
        return pa.table([[rows["row"][0].as_py()], [rows["part"][0].as_py() // _JOINED], [_pack(joined)]], schema=kinds)

    found = ranges.select("row", "part", "a", "b", "a_start", "b_start").repartition("row", "part").mapInArrow(
        align, "row long, part long, aligned binary")
    while most > 1:
        found = found.groupBy("row", F.expr(f"part div {_JOINED}").alias("above")).applyInArrow(
            join, "row long, part long, aligned binary")
        most = -(-most // _JOINED)
    return stored(found.select("row", "aligned"), "joined-fragments")


class WordEncoder:
    """The ids of texts by both tokenizers, put together from those of their words."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.known: dict[str, bytes] = {}  # a word's ids of the first side, then those of the second, which are marked
        self.lost: set[str] = set()        # words that a tokenizer does not give back

    def encode(self, texts: list[str | None]) -> list[pa.Array]:
        """Each text's ids of either side, packed; none if a tokenizer does not give the text back."""
        split = [self.pair.words.findall(" " + text) if text else [] for text in texts]
        distinct = set().union(*split)
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
            self.lost.clear()
        new = [word for word in distinct if word not in self.known]
        for joined in (True, False):
            self._learn([word for word in new if word[-1].isspace() != joined], joined)
        if not self.lost.isdisjoint(distinct):
            split = [words if self.lost.isdisjoint(words) else [] for words in split]
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        upto = np.cumsum([len(ids) // 4 for ids in found])
        ids = np.frombuffer(b"".join(found), "<u4")
        second = ids >= _SECOND
        return [_binary(ids[side] & (_SECOND - 1), kind, _sums(side, upto)) for side, kind in zip((~second, second), self.pair.kinds)]

    def _learn(self, words: list[str], joined: bool) -> None:
        if not words:
            return
        (a, n_a), (b, n_b) = self.pair.encode(words, joined)
        ids = np.empty(len(a) + len(b), "<u4")
        ids[np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)] = a
        ids[np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)] = b + _SECOND
        data, ends = ids.tobytes(), (4 * np.cumsum(n_a + n_b)).tolist()
        self.known.update((word, data[i:j]) for word, i, j in zip(words, [0, *ends], ends))
        self.lost.update(words[i] for i in np.flatnonzero(n_a == 0).tolist())


def _binary(ids: np.ndarray, kind: np.dtype, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of ids, each as one binary value."""
    ends = np.append(0, np.cumsum(counts) * kind.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(kind))])


def _sums(values: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, each ending before its place in ``upto``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[upto], prepend=0)


def _encoded(texts: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """``(doc_id, a, b)``: the ids of each text by both tokenizers, stored."""
    kinds = texts.selectExpr("doc_id", "X'' AS a", "X'' AS b").schema

    def run(batches):
        words = WordEncoder(tokenizer_pair(*paths))
        for batch in in_slices(batches, 500):
            schema = pa.schema([batch.schema.field(0), ("a", pa.binary()), ("b", pa.binary())])
            yield record_batch(schema, batch.column(0), *words.encode(batch.column(1).to_pylist()))

    return stored(texts.select("doc_id", "text").mapInArrow(run, kinds), "encoded-texts")


_PAIR_COUNTS = pa.schema([("pair", pa.int64()), ("links", pa.int64())])


def _count_links(short: DataFrame, long: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Every linked pair of ids (``pair``), its number of links, and whether none of its second id has more."""

    def of_texts(batches):
        pair = tokenizer_pair(*paths)
        for batch in in_slices(batches, 2000):
            tokens, *_ = pair.unpack(*batch.columns)
            yield record_batch(_PAIR_COUNTS, *np.unique(tokens.links()[0], return_counts=True))

    def of_ranges(batches):
        for batch in in_slices(batches, 50):
            found = [_whole(x) for x in batch.column(0).to_pylist()]
            yield record_batch(_PAIR_COUNTS, *merge_counts([x.pairs for x in found], [x.counts for x in found]))

    kinds = "pair long, links long"
    counted = short.select("a", "b").mapInArrow(of_texts, kinds).unionByName(long.select("aligned").mapInArrow(of_ranges, kinds))
    summed = counted.groupBy("pair").agg(F.sum("links").alias("links")).where("links > 0")
    summed = stored(summed.withColumn("b", F.expr("pair & 4294967295")), "linked-pairs")
    highest = summed.groupBy("b").agg(F.max("links").alias("highest"))
    return stored(summed.join(highest, "b").select("pair", "links", (F.col("links") == F.col("highest")).alias("best")), "link-counts")


def _whole(joined: bytes) -> Aligned:
    """The alignment of a whole text: what is open at its start begins a group there."""
    text = _unpack(joined)
    return close(text.left) + text.closed


class Frequent:
    """The counts of frequent pairs, known to every task."""

    def __init__(self, pairs: np.ndarray, links: np.ndarray, best: np.ndarray):
        self.pairs, self.links, self.best = pairs, links, best

    def knows(self, links: np.ndarray) -> np.ndarray:
        if not len(self.pairs):
            return np.zeros(len(links), bool)
        return self.pairs[np.minimum(np.searchsorted(self.pairs, links), len(self.pairs) - 1)] == links

    def worth(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per link: is its pair the most frequent of its second id, and how many links has the pair; 0 if unknown."""
        known = self.knows(links)
        at = np.searchsorted(self.pairs, links[known])
        best, count = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
        best[known], count[known] = self.best[at], self.links[at]
        return best, count


_FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_documents(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                    range_bytes: int = 65_536, frequent_pairs: int = 1 << 20) -> DataFrame:
    """Each text's tokens by both tokenizers, aligned.

    Returns ``doc_id``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``), ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (overlapping pairs of tokens), ``n_best`` (links whose pair of ids is the most frequent one of its
    second id in all texts) and ``count_sum`` (the sum over links of their pair's number of links in all texts).

    A NULL or empty text, or one that a tokenizer does not give back exactly, has no tokens.  NULL and repeated
    ids are handled row by row.  Texts longer than ``range_bytes`` are aligned in ranges.  The counts of the
    ``frequent_pairs`` most frequent pairs travel to every task; rarer ones are joined.
    """
    paths = (a_path, b_path)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    short, long = _encoded(texts.where(~is_long), paths), stored(texts.where(is_long), "long-texts")
    joined = _join_ranges(_ranges(long.select("row", "text"), paths, range_bytes), paths)
    counts = _count_links(short, joined, paths)
    some_rare = counts.count() > frequent_pairs
    kept = (counts.orderBy(F.desc("links"), "pair").limit(frequent_pairs) if some_rare else counts).toArrow().sort_by("pair")
    known = docs.sparkSession.sparkContext.broadcast(tuple(kept.column(c).to_numpy() for c in ("pair", "links", "best")))
    more = [("groups", pa.string()), *[(n, pa.int64()) for n in _FIGURES], ("rare", pa.list_(pa.int64()))]

    def of_texts(batches):
        frequent, pair = Frequent(*known.value), tokenizer_pair(*paths)
        for batch in in_slices(batches, 2000):
            tokens, n_a, n_b = pair.unpack(*batch.columns[1:])
            a_upto, upto = np.cumsum(n_a), np.cumsum(n_a + n_b)
            groups, last = tokens.groups()
            links, ends = tokens.links()
            links_upto = np.searchsorted(ends, np.append(0, tokens.a_ends)[a_upto], "right")
            best, count = frequent.worth(links)
            unknown = ~frequent.knows(links) if some_rare else np.zeros(len(links), bool)
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.append(0, np.cumsum(unknown))[links_upto]), pa.int32()),
                                            pa.array(links[unknown], pa.int64()))
            yield record_batch(pa.schema([batch.schema.field(0), *more]), batch.column(0),
                               [_joined(groups[i:j]) for i, j in zip((upto - n_a - n_b).tolist(), upto.tolist())],
                               n_a, n_b, _sums(last, a_upto), np.diff(links_upto, prepend=0),
                               _sums(best, links_upto), _sums(count, links_upto), rare)

    def of_ranges(batches):
        frequent = Frequent(*known.value)
        for batch in in_slices(batches, 50):
            found = [_whole(x) for x in batch.column(1).to_pylist()]
            worth = [frequent.worth(x.pairs) if len(x.pairs) else (x.pairs, x.pairs) for x in found]
            others = [np.repeat(x.pairs, x.counts * ~frequent.knows(x.pairs)) if some_rare and len(x.pairs) else [] for x in found]
            schema = pa.schema([batch.schema.field(0), *more])
            yield record_batch(schema, batch.column(0), [x.groups for x in found], [x.n_a for x in found], [x.n_b for x in found],
                               [x.n_groups for x in found], [int(x.counts.sum()) for x in found],
                               *[[int((x.counts * w[i]).sum()) for x, w in zip(found, worth)] for i in (0, 1)], others)

    kinds = short.selectExpr("doc_id", "'' AS groups", *[f"0L AS {c}" for c in _FIGURES], "array(0L) AS rare").schema
    aligned = short.mapInArrow(of_texts, kinds).unionByName(
        long.select("row", "doc_id").join(joined, "row").select("doc_id", "aligned").mapInArrow(of_ranges, kinds))
    if not some_rare:
        return aligned.drop("rare")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    extra = aligned.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row").agg(
        F.count_if("best").alias("best_more"), F.sum("links").alias("sum_more"))
    return aligned.join(extra, "row", "left").select(
        "doc_id", "groups", *_FIGURES[:4], (F.col("n_best") + F.coalesce("best_more", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("sum_more", F.lit(0))).alias("count_sum"))
