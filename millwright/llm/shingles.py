"""Near-duplicate documents by word shingles: an exact Jaccard join with multi-match prefixes.

Order all shingles by how rare they are.  If two sets overlap enough, the rare ends
("prefixes") of both must share a shingle; with prefixes longer by k they must share
1 + k.  Each document picks the length whose estimated cost is lowest: documents full of
common shingles take longer prefixes and so need more matches before a pair is
verified.  How many a pair needs follows from its two sizes and prefixes.

Documents with equal shingle sets form one class and are compared once.  Large groups of
near copies are first tied to one of their members, so that no group lists all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import in_slices, mix, record_batch, stored, word_hashes
from millwright.llm.graph import connected_components

_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SLOTS = 1 << 20        # counters that estimate how common a shingle is; they change the work, not the result
_BITS = 1 << 24         # of the filter for sets that a verification needs; false hits only cost time
_MOST_MATCHES = 64      # longest extension of a prefix
_COMPARISON = 20        # cost of verifying a pair, in prefix shingles
_LARGE_RUN = 16         # documents sharing a shingle, from which one member stands for the others at first
_ENTRIES_PER_BUCKET = 500_000
_PARTS = 8                  # in which the common shingles of a set are counted
_PAIRS_AT_ONCE = 2_000_000  # held in a task's memory
_BLOCK = 1000               # sets of a frequent shingle that meet another such block at a time
_BLOCKS_PER_TASK = 16       # pairs of blocks
_LEVEL = np.uint64(58)      # a prefix shingle holds its level above this bit
_ENTRY = np.dtype([("token", "<u4"), ("row", "<u2")])  # the last bit of a token tells a common shingle
_SET = np.dtype([("set", "<i8"), ("group", "<i8"), ("size", "<i4"), ("rest", "<i4"), ("common", "<i4", _PARTS), ("reach", "?")])


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``words`` words.

    Words are separated by ASCII blanks and compared with A-Z lower-cased.  A shorter text
    is one shingle as a whole; a text without words has none.
    """
    hashes, document = word_hashes([(t or "").encode().lower() for t in texts], _BLANK)
    bounds = np.searchsorted(document, np.arange(len(texts) + 1))
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for place in range(words):
        rolled += hashes[place:place + len(rolled)] * factors[place]
    rolled = mix(rolled)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            ordered = np.sort(rolled[start:end - words + 1])
            out.append(ordered[np.r_[True, ordered[1:] != ordered[:-1]]])
        else:
            short = hashes[start:end] * factors[:end - start]
            out.append(mix(np.array([short.sum() + np.uint64(end - start)], np.uint64)) if end > start
                       else np.empty(0, np.uint64))
    return out


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(mix(np.array([mix(shingles + np.uint64(1)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _summed(rows: DataFrame, column: str, kind: str) -> np.ndarray | None:
    """The sum of fixed-size arrays, added up on the executors."""
    arrays = rows.select(column).rdd.map(lambda row: np.frombuffer(row[0], kind).astype(np.int32))
    return None if arrays.isEmpty() else arrays.treeReduce(np.add, depth=3)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's name and size; per task the counts of shingles by slot."""
    from pyspark.sql.pandas.types import to_arrow_type

    types = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("n_shingles", pa.int64()),
                       ("set", pa.int64()), ("slots", pa.binary())])

    def run(batches):
        counts = np.zeros(_SLOTS, np.int64)
        for part in in_slices(batches, 1000):
            sets = shingle_sets(part.column(1).to_pylist(), words)
            if sets:
                counts += np.bincount((np.concatenate(sets) % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS)
            yield record_batch(types, part.column(0), [len(s) for s in sets], [set_id(s) for s in sets],
                               [None] * len(sets))
        if counts.any():
            yield record_batch(types, [None], [None], [None], [np.minimum(counts, 65535).astype("<u2").tobytes()])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_shingles long, set long, slots binary")


def _levels(counts: np.ndarray | None) -> np.ndarray:
    """For each slot, on a log scale, how much more it holds than a slot of rare shingles does."""
    if counts is None:
        return np.zeros(_SLOTS, np.uint8)
    usual = np.median(counts)
    return np.log2(np.maximum(counts - usual - 4 * np.sqrt(usual) - 1, 1)).astype(np.uint8)


def overlap(size, other, percent: int):
    """Shingles that sets of these sizes share at ``percent`` similarity or more."""
    return -(-percent * (size + other) // (100 + percent))


def prefix(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rare end of a set in which every similar set has a match, or several, and how
    many shingles of the whole set are common, counted apart by their last bits.

    With a prefix longer by k, k more matches are asked for, and at most (sum of the prefix
    shingles' frequencies) / (matches) sets come to verification; the length for which
    that and the prefix itself cost least is taken.
    """
    size = len(shingles)
    level = levels[(shingles % np.uint64(_SLOTS)).astype(np.int64)].astype(np.uint64)
    ordered = np.sort((level << _LEVEL) | (shingles >> np.uint64(6)))
    least = (percent * size + 99) // 100  # shared with any similar set
    extra = np.arange(1, min(_MOST_MATCHES, least) + 1)
    lengths = size - least + extra
    common = np.cumsum(np.exp2((ordered >> _LEVEL).astype(np.float64)) - 0.5)
    matches = extra + overlap(size, size, percent) - least
    parts = np.bincount((ordered[ordered >> _LEVEL > 0] % np.uint64(_PARTS)).astype(np.int64), minlength=_PARTS)
    return ordered[:lengths[np.argmin(lengths + _COMPARISON * common[lengths - 1] / matches)]], parts.astype("<i4")


def _prefixes(docs: DataFrame, levels, words: int, percent: int) -> DataFrame:
    """Per set its size, how many of its shingles lie beyond its prefix, whether the prefix reaches
    common ones, the counts of common ones, and the prefix.

    A set with too few common shingles for any similar set has to share rare ones, too,
    and is found by these alone.
    """
    types = pa.schema([("set", pa.int64()), ("size", pa.int32()), ("rest", pa.int32()), ("reach", pa.bool_()),
                       ("common", pa.binary()), ("tokens", pa.binary())])

    def run(batches):
        seen: set[int] = set()
        for part in in_slices(batches, 1000):
            rows = []
            for shingles in shingle_sets(part.column(1).to_pylist(), words):
                name, size = set_id(shingles), len(shingles)
                if size and name not in seen:
                    seen.add(name)
                    tokens, common = prefix(shingles, levels.value, percent)
                    rest, reach = size - len(tokens), bool(tokens[-1] >> _LEVEL > 0)
                    if 100 * int(common.sum()) < percent * size:
                        tokens = tokens[tokens >> _LEVEL == 0]
                    rows.append((name, size, rest, reach, common.tobytes(), tokens.tobytes()))
            yield record_batch(types, *(zip(*rows) if rows else [[]] * 6))

    return docs.mapInArrow(run, "set long, size int, rest int, reach boolean, common binary, tokens binary")


def _dealt(keys: np.ndarray, owner: np.ndarray, common: np.ndarray, sets: np.ndarray, buckets: int):
    """Shingles of a batch by bucket: the bucket, its entries and the sets they are from."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    tokens = (keys >> np.uint64(32)).astype(np.uint32) & ~np.uint32(1) | common
    packed = []
    for rows in np.split(order, starts[1:]) if len(order) else []:
        own, place = np.unique(owner[rows], return_inverse=True)
        entries = np.empty(len(rows), _ENTRY)
        entries["token"], entries["row"] = tokens[rows], place
        packed.append((entries.tobytes(), sets[own].tobytes()))
    return numbers, *(zip(*packed) if packed else [[]] * 2)


_BUCKETS = pa.schema([("bucket", pa.int32()), ("entries", pa.binary()), ("sets", pa.binary())])
_BUCKETS_SQL = "bucket int, entries binary, sets binary"


def _entries(group: pa.Table, kind) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a bucket and, for each, the set it is from."""
    entries = [np.frombuffer(e, _ENTRY) for e in group.column("entries").to_pylist()]
    sets = [np.frombuffer(s, kind) for s in group.column("sets").to_pylist()]
    return np.concatenate(entries)["token"], np.concatenate([s[e["row"]] for e, s in zip(entries, sets)])


def _in_several_sets(prefixes: DataFrame, buckets: int) -> DataFrame:
    """The prefixes without shingles that are in no other prefix; most are, so that only a few
    go on together with what is known of their sets."""
    def deal(batches):
        for part in in_slices(batches, 4000):
            tokens = [np.frombuffer(t, np.uint64) for t in part.column(1).to_pylist()]
            if tokens:
                owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
                tokens = np.concatenate(tokens)
                yield record_batch(_BUCKETS, *_dealt(mix(tokens), owner, tokens >> _LEVEL > 0,
                                                     part.column(0).to_numpy(), buckets))

    types = pa.schema([("set", pa.int64()), ("tokens", pa.binary())])

    def meet(group: pa.Table) -> pa.Table:
        token, owner = _entries(group, "<i8")
        order = np.lexsort((owner, token))
        token, owner = token[order], owner[order]
        new = np.r_[True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])]
        token, owner = token[new], owner[new]
        same = token[1:] == token[:-1]
        several = np.r_[False, same] | np.r_[same, False]
        token, owner = token[several], owner[several]
        order = np.argsort(owner, kind="stable")
        names, starts = np.unique(owner[order], return_index=True)
        wide = token[order].astype(np.uint64) | np.uint64(group.column("bucket")[0].as_py() << 32)
        return pa.table([names, [t.tobytes() for t in np.split(wide, starts[1:])] if len(names) else []], schema=types)

    found = (prefixes.select("set", "tokens").mapInArrow(deal, _BUCKETS_SQL).groupBy("bucket")
             .applyInArrow(meet, "set long, tokens binary").groupBy("set").agg(F.listagg("tokens").alias("tokens")))
    return found.join(prefixes.drop("tokens").dropDuplicates(["set"]), "set")


def _buckets(prefixes: DataFrame, buckets: int, one_in: int = 1) -> DataFrame:
    """Prefix shingles dealt to buckets, many packed into a row beside the sets they are from;
    ``one_in`` keeps that share of shingles."""
    def run(batches):
        for part in in_slices(batches, 4000):
            tokens = [np.frombuffer(t, np.uint64) for t in part.column(6).to_pylist()]
            if not tokens:
                continue
            sets = np.empty(len(tokens), _SET)
            for at, name in enumerate(["set", "group", "size", "rest"]):
                sets[name] = part.column(at).to_numpy()
            sets["reach"] = part.column(4).to_pylist()
            sets["common"] = np.frombuffer(b"".join(part.column(5).to_pylist()), "<i4").reshape(-1, _PARTS)
            owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
            tokens = np.concatenate(tokens)
            keys = mix(tokens)
            chosen = keys % np.uint64(one_in) == 0
            yield record_batch(_BUCKETS, *_dealt(keys[chosen] // np.uint64(one_in), owner[chosen],
                                                 tokens[chosen] % np.uint64(2) > 0, sets, buckets))

    return prefixes.select("set", "group", "size", "rest", "reach", "common", "tokens").mapInArrow(run, _BUCKETS_SQL)


def _ordered(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bucket's shingles, each set once under each, ordered by shingle and group; which are common; and their sets."""
    token, owner = _entries(group, _SET)
    order = np.lexsort((owner["set"], owner["group"], token))
    token, owner = token[order], owner[order]
    new = np.r_[True, (token[1:] != token[:-1]) | (owner["set"][1:] != owner["set"][:-1])]
    return token[new], token[new] % 2 > 0, owner[new]


_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shared", pa.int64()), ("need", pa.int32())])
_PAIRS_SQL = "a long, b long, shared long, need int"


def _matches(one: np.ndarray, other: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of sets that share a shingle: whether this match counts, and how many such matches the pair needs.

    Where both prefixes reach common shingles, they hold all rare ones of their sets.  If the
    common ones are then too few to make the sets similar, the rare matches alone decide;
    edited copies of one text, with shingles of their own, are told apart in this way
    without listing all their pairs.
    """
    sizes = one["size"].astype(np.int64), other["size"].astype(np.int64)
    whole = overlap(*sizes, percent)
    short = whole - np.minimum(one["common"], other["common"]).sum(axis=1)
    by_rare = one["reach"] & other["reach"] & (short > 0)
    return ((whole <= np.minimum(*sizes)) & ~(by_rare & common),
            np.where(by_rare, short, whole - np.maximum(one["rest"], other["rest"])))


def _pair_table(matches: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    """Distinct pairs of sets, with how many matches they have here and need in all."""
    one, other, need = (np.concatenate(part) for part in zip(*matches))
    pairs = np.stack([np.minimum(one, other), np.maximum(one, other)], axis=1)
    distinct, first, counts = np.unique(pairs, axis=0, return_index=True, return_counts=True)
    return pa.table([distinct[:, 0], distinct[:, 1], counts, need[first].astype(np.int32)], schema=_PAIRS)


def _stars(percent: int):
    """In each large run of sets sharing a shingle, one set with every other one: the set with the
    most common shingles, since edited copies have shingles of their own and their original has none."""
    def run(group: pa.Table) -> pa.Table:
        token, common, owner = _ordered(group)
        order = np.lexsort((owner["set"], -owner["common"].sum(axis=1), token))
        token, common, owner = token[order], common[order], owner[order]
        starts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        sizes = np.diff(np.r_[starts, len(token)])
        first = np.repeat(starts, sizes)
        other = np.flatnonzero(np.repeat(sizes > _LARGE_RUN, sizes) & (np.arange(len(token)) != first))
        counts, need = _matches(owner[first[other]], owner[other], common[other], percent)
        return _pair_table([(owner["set"][first[other]][counts], owner["set"][other][counts], need[counts])])

    return run


_FOUND = pa.schema([*_PAIRS, ("common", pa.bool_()), ("one", pa.binary()), ("other", pa.binary())])
_FOUND_SQL = _PAIRS_SQL + ", common boolean, one binary, other binary"


def _candidates(percent: int):
    """All pairs of sets that share a shingle, can be similar and are not yet in one group.

    Pairs leave in steps, each with its own counts.  A shingle with more pairs than a step holds
    gives pairs of blocks of its sets instead, to be compared in other tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, common, owner = _ordered(pa.Table.from_batches(batches))
        if not len(token):
            return
        new_token = np.r_[True, token[1:] != token[:-1]]
        new_group = new_token | np.r_[True, owner["group"][1:] != owner["group"][:-1]]
        ends = lambda new: np.repeat(np.r_[np.flatnonzero(new)[1:], len(token)],
                                     np.diff(np.r_[np.flatnonzero(new), len(token)]))
        # each entry pairs with those between the end of its group and the end of its shingle
        group_end, partners = ends(new_group), ends(new_token) - ends(new_group)
        starts = np.flatnonzero(new_token)
        sizes = np.diff(np.r_[starts, len(token)])
        large = np.add.reduceat(partners, starts) > _PAIRS_AT_ONCE
        partners[np.repeat(large, sizes)] = 0
        steps = np.cumsum(partners) // _PAIRS_AT_ONCE
        for part in np.split(np.arange(len(token)), np.flatnonzero(steps[1:] != steps[:-1]) + 1):
            count = partners[part]
            left = np.repeat(part, count)
            right = np.arange(len(left)) + np.repeat(group_end[part] - (np.cumsum(count) - count), count)
            counts, need = _matches(owner[left], owner[right], common[left], percent)
            pairs = _pair_table([(owner["set"][left[counts]], owner["set"][right[counts]], need[counts])])
            for batch in pairs.to_batches():
                yield record_batch(_FOUND, *batch.columns, *[pa.nulls(batch.num_rows, f.type) for f in list(_FOUND)[4:]])
        for start, size in zip(starts[large], sizes[large]):
            blocks = [owner[at:min(at + _BLOCK, start + size)] for at in range(start, start + size, _BLOCK)]
            for place, one in enumerate(blocks):
                for other in blocks[place:]:
                    if one["group"][0] != other["group"][-1]:  # in order of groups, so otherwise all are in one
                        yield record_batch(_FOUND, [None], [None], [None], [None], [bool(common[start])], [one.tobytes()],
                                           [None if other is one else other.tobytes()])

    return run


def _between_blocks(percent: int):
    """The pairs of sets from two blocks, or within one, that share the blocks' shingle."""
    def run(batches):
        for batch in batches:
            for common, one, other in zip(*(column.to_pylist() for column in batch.columns)):
                left = np.frombuffer(one, _SET)
                right = left if other is None else np.frombuffer(other, _SET)
                apart = left["group"][:, None] != right["group"]
                first, second = np.nonzero(np.triu(apart) if other is None else apart)
                counts, need = _matches(left[first], right[second], np.full(len(first), common), percent)
                yield from _pair_table([(left["set"][first[counts]], right["set"][second[counts]], need[counts])]).to_batches()

    return run


def _candidate_pairs(prefixes: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Pairs of sets with enough matches to be verified."""
    found = stored(_buckets(prefixes, buckets).groupBy("bucket").applyInArrow(_candidates(percent), _FOUND_SQL), "matches")
    pairs = found.where("one IS NULL").select("a", "b", "shared", "need")
    blocks = found.where("one IS NOT NULL").select("common", "one", "other")
    count = blocks.count()
    if count:
        pairs = pairs.unionByName(blocks.repartition(-(-count // _BLOCKS_PER_TASK))
                                  .mapInArrow(_between_blocks(percent), _PAIRS_SQL))
    return (pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("need").alias("need"))
            .where("shared >= need").select("a", "b"))


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, compared in full."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()

    def mark(batches):
        bits = np.zeros(_BITS, bool)
        for part in batches:
            bits[(part.column(0).to_numpy().view(np.uint64) % np.uint64(_BITS)).astype(np.int64)] = True
        yield pa.record_batch([pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["bits"])

    marks = needed.mapInArrow(mark, "bits binary").rdd.map(lambda row: np.frombuffer(row[0], np.uint8))
    filled = docs.sparkSession.sparkContext.broadcast(marks.treeReduce(np.bitwise_or, depth=3))
    types = pa.schema([("set", pa.int64()), ("shingles", pa.binary())])

    def run(batches):
        seen: set[int] = set()
        for part in in_slices(batches, 1000):
            rows = []
            for shingles in shingle_sets(part.column(1).to_pylist(), words):
                name = set_id(shingles)
                bit = name % (1 << 64) % _BITS
                if filled.value[bit >> 3] >> (7 - (bit & 7)) & 1 and name not in seen:
                    seen.add(name)
                    rows.append((name, shingles.tobytes()))
            yield record_batch(types, *(zip(*rows) if rows else [[], []]))

    # both joins below read this one shuffle
    sets = docs.mapInArrow(run, "set long, shingles binary").dropDuplicates(["set"])

    def compare(batches):
        for part in batches:
            keep = []
            for one, other in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.select("a", "b").join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(compare, "a long, b long"))


def _bucket_count(prefixes: DataFrame) -> int:
    entries = prefixes.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    return max(prefixes.sparkSession.sparkContext.defaultParallelism * 4, entries // 8 // _ENTRIES_PER_BUCKET)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over pairs with a Jaccard similarity of at least ``percent`` / 100.

    Documents without words link with nothing.  Rows with equal texts are copies even when
    they repeat an id; a NULL id is kept, and ids that are not NULL name the component.
    Other columns are left out; an empty table gives an empty table.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    described = stored(_describe(docs, words), "described")
    levels = spark.sparkContext.broadcast(_levels(_summed(described.where("slots IS NOT NULL"), "slots", "<u2")))
    members = described.where("slots IS NULL").drop("slots")
    prefixes = stored(_prefixes(docs, levels, words, percent), "prefixes")
    prefixes = stored(_in_several_sets(prefixes, _bucket_count(prefixes)), "shared-prefixes")
    buckets = _bucket_count(prefixes)

    prefixes = prefixes.withColumn("group", F.col("set"))
    stars = stored(_buckets(prefixes, buckets, 8).groupBy("bucket").applyInArrow(_stars(percent), _PAIRS_SQL)
                   .select("a", "b").distinct(), "stars")
    links = None
    if not stars.isEmpty():
        links = stored(_verified(docs, stars, words, percent), "links")
        groups = stored(connected_components(links), "groups").select(F.col("node").alias("set"), "component")
        prefixes = prefixes.join(groups, "set", "left").withColumn("group", F.coalesce("component", "group"))
    pairs = stored(_candidate_pairs(prefixes, buckets, percent), "candidates")
    if not pairs.isEmpty():
        found = _verified(docs, pairs, words, percent)
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = spark.createDataFrame([], "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "set")
    members = stored(members.join(groups, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set").alias("component")), "members")
    smallest = stored(members.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")),
                      "smallest")
    return members.join(smallest, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
