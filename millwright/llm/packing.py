"""Best-fit packing of token sequences, certified by lower bounds.

Pieces are dealt to groups of bounded size; each group is packed by best-fit
decreasing.  Dual-feasible functions then give a lower bound on the sequences any
packing of the group needs.  Where a group uses more, its loosest sequences are opened
again and their pieces meet those of other groups in the next round, until one group is left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import in_slices, record_batch, stored
from millwright.llm.tokens import encoder

_PIECES_PER_GROUP = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each whole text followed by ``end_id``, cut only where a document exceeds
    ``capacity``: one row per piece with its start, length and the crc32 of its ids.

    A NULL or empty text is one piece holding only ``end_id``.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    types = pa.schema([("doc_id", to_arrow_type(narrow.schema["doc_id"].dataType)), ("piece", pa.int32()),
                       ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = int(end_id).to_bytes(4, "little")

    def run(batches):
        encode = encoder(tokenizer_path).encode
        for part in in_slices(batches, 1000):
            rows, numbers, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(part.column(1).to_pylist()):
                ids = (encode(text) if text else b"") + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
            yield record_batch(types, part.column(0).take(pa.array(rows, pa.int64())), numbers, starts, lengths, sums)

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, capacity: int) -> float:
    """How many sequences any packing needs, before rounding up.

    The maximum over dual-feasible functions: the plain volume, and for each threshold t
    up to half the capacity the function that counts pieces above capacity - t as whole,
    pieces below t as nothing and the others by volume.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.float64)
    number = np.concatenate([[0], np.cumsum(counts)])
    volume = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))]) / capacity
    t = np.arange(0, capacity // 2 + 1)
    high = capacity - t + 1
    return float(((number[-1] - number[high]) + (volume[high] - volume[t])).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each piece, and the room left in each sequence."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has exactly r tokens of room
    left: list[int] = []
    for at, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, len(left)
            left.append(capacity)
        sequence[at], offset[at] = into, capacity - room
        left[into] = room = room - length
        if room:
            open_by_room[room].append(into)
            rooms |= 1 << room
    return sequence, offset, np.array(left, np.int64)


def pack(pieces: DataFrame, capacity: int = 4096, per_group: int = _PIECES_PER_GROUP) -> DataFrame:
    """Put pieces (``length`` from 1 to ``capacity``) into as few sequences as found.

    Returns the pieces' columns plus ``sequence_id`` and ``offset``; the pieces of a
    sequence lie gapless from 0.  Full pieces get a sequence of their own.  Repeated rows
    and NULL ids are packed like any other; an empty table gives an empty table.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rest = stored(pieces.select(*names, F.monotonically_increasing_id().alias("_row")), "pieces")
    done = (rest.where(F.col("length") == capacity)
            .select(*names, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    rest = rest.where(F.col("length") < capacity)
    level = 0
    while True:
        total = rest.count()
        groups = max(1, -(-total // per_group))
        out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
        packed = stored(
            rest.withColumn("_group", F.pmod(F.xxhash64("_row", F.lit(level)), F.lit(groups)).cast("long"))
            .groupBy("_group").applyInArrow(_packer(capacity, level, groups > 1),
                                            f"{out}, _group long, sequence_id long, offset long, _open boolean"),
            "packed")
        done = done.unionByName(packed.where(~F.col("_open")).select(*names, "sequence_id", "offset"))
        if groups == 1:
            return done
        rest, level = packed.where("_open").drop("_group", "sequence_id", "offset", "_open"), level + 1


def _packer(capacity: int, level: int, exchange: bool):
    def run(group: pa.Table) -> pa.Table:
        # the same rows in the same order on every attempt, however the shuffle delivered them
        group = group.sort_by("_row")
        lengths = group.column("length").to_numpy()
        sequence, offset, left = best_fit(lengths, capacity)
        excess = len(left) - lower_bound(lengths, capacity)
        opened = np.zeros(len(left), bool)
        if exchange and excess > 0:
            # the loosest sequences, at least as many as the bound might save, and one to fill up
            opened[np.argsort(-left, kind="stable")[:int(np.ceil(excess)) + 1]] = True
        number = group.column("_group")[0].as_py()
        ids = (np.int64(level) << 56) | (np.int64(number) << 20) | sequence
        return (group.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))
                .append_column("_open", pa.array(opened[sequence])))

    return run
