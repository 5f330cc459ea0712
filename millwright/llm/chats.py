"""Reply trees as chat transcripts.

Messages answer one another and so form trees.  Every path from a first message to an unanswered
one is a possible conversation.  The paths are found by self-joins of doubling reach: after n of
them, each message knows its ancestors up to 2^n - 1 steps above.  Paths are then ranked by score
within their tree, and each chosen one becomes one transcript.

A transcript holds ``### role: text</turn>`` and a line break per message.  What looks like such a
mark inside a text gets a backslash in front (backslashes already there are doubled), so the texts
can be read back exactly and no text can pretend to be a turn.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.common import in_slices, record_batch, stored

_HEAD = r"### [\w.~%-]*: "
_END = "</turn>"
_TO_ESCAPE = re.compile(rf"(?<!\\)(\\*+)({_HEAD}|{_END}|\Z)")
_ESCAPED = re.compile(rf"(?<!\\)(\\++)({_HEAD}|{_END}|\Z)")
_TURN_HEAD = re.compile(_HEAD)


def _plain(text: str) -> bool:
    return "### " not in text and _END not in text and not text.endswith("\\")


def escape(text: str) -> str:
    """The text with a backslash before everything that looks like a mark of the template."""
    return text if _plain(text) else _TO_ESCAPE.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    return text if _plain(text) else _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def transcript(turns: list[tuple[str, str]], learned_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The transcript of (role, text) pairs, and the spans of the texts to learn from (by code point)."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"### {quote(role, safe='')}: ", escape(text)
        parts += [head, body, _END, "\n"]
        if role == learned_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(_END) + 1
    return "".join(parts), spans


def read_transcript(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a transcript was made of."""
    turns, at = [], 0
    while at < len(text):
        head = _TURN_HEAD.match(text, at)
        end = text.index(_END + "\n", head.end())
        while _backslashes(text, head.end(), end) % 2:  # an escaped one
            end = text.index(_END + "\n", end + 1)
        turns.append((unquote(head[0][4:-2]), unescape(text[head.end():end])))
        at = end + len(_END) + 1
    return turns


def _backslashes(text: str, start: int, end: int) -> int:
    at = end
    while at > start and text[at - 1] == "\\":
        at -= 1
    return end - at


def replies_in_order(rows: DataFrame, tree_col: str = "conv_id", turn_col: str = "turn") -> tuple[DataFrame, DataFrame]:
    """Plain conversations as trees of one branch: the rows with a ``message_id``, and who answers whom.

    Returns the messages and their links.  Each turn answers the one before; turns without a number
    come last, and those with the same number are ordered by their content.  A repeated row stays.
    """
    place = F.struct(F.coalesce(turn_col, F.lit((1 << 63) - 1)).cast("long").alias("turn"), F.xxhash64("role", "text").alias("content"))
    messages = rows.select(F.col(tree_col).alias("tree_id"), place.alias("message_id"), "role", "text")
    before = F.lag("message_id").over(Window.partitionBy("tree_id").orderBy("message_id"))
    return messages, messages.select("tree_id", "message_id").distinct().withColumn("parent_id", before)


def leaf_paths(links: DataFrame) -> DataFrame:
    """``(tree_id, leaf, message_id, above)``: the messages on the way from each unanswered message
    (``above`` 0) up to the first one of its tree.

    ``links`` holds ``tree_id``, ``message_id`` and ``parent_id``.  A message whose parent is NULL or
    missing begins a tree; of several parents the smallest counts.  Messages that answer each other
    in a circle have no beginning and give no path.
    """
    links = stored(links.groupBy("tree_id", "message_id").agg(F.min("parent_id").alias("parent_id")), "replies")
    known = links.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = stored(links.join(known, ["tree_id", "parent_id"]).select(
        "tree_id", "message_id", F.col("parent_id").alias("up")), "jumps")
    first = links.join(jumps, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    answered = jumps.select("tree_id", F.col("up").alias("message_id"))
    walks = stored(links.join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("above")), "walks")
    most = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1  # how far one jump goes, and how many messages of each path are known
    while reach < most and not jumps.isEmpty():
        further = walks.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("up").alias("message_id"), (F.col("above") + reach).alias("above"))
        walks = walks.unionByName(stored(further, "walks"))
        onward = jumps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        jumps = stored(jumps.join(onward, ["tree_id", "up"]).select("tree_id", "message_id", F.col("next").alias("up")),
                       "jumps")
        reach *= 2
    begun = walks.join(first, ["tree_id", "message_id"]).select("tree_id", "leaf")
    return stored(walks.join(begun, ["tree_id", "leaf"], "left_semi"), "paths")


def best_paths(paths: DataFrame, messages: DataFrame, score_col: str, keep: int) -> DataFrame:
    """The ``keep`` paths of each tree with the highest sum of message scores (NULL counts 0);
    of equal ones, that with the smaller leaf comes first."""
    scores = messages.groupBy("tree_id", "message_id").agg(F.max(score_col).cast("double").alias("score"))
    summed = paths.join(scores, ["tree_id", "message_id"], "left").groupBy("tree_id", "leaf").agg(
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("score"))
    place = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf"))
    chosen = summed.withColumn("branch", place).where(F.col("branch") <= keep)
    return paths.join(chosen.select("tree_id", "leaf"), ["tree_id", "leaf"], "left_semi")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def transcripts(messages: DataFrame, paths: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One transcript per path: ``tree_id``, ``transcript`` and ``loss_spans``, the code points to learn from.

    NULL roles and texts count as empty; messages on no path are left out; an empty table gives none.
    """
    turn = F.struct((-F.col("above")).alias("place"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    gathered = messages.join(paths, ["tree_id", "message_id"]).groupBy("tree_id", "leaf").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")).select("tree_id", "turns.role", "turns.text")
    out = gathered.selectExpr("tree_id", "'' AS transcript", "array(struct(0L AS start, 0L AS end)) AS loss_spans").schema

    def run(batches):
        for part in in_slices(batches, 500):
            made = [transcript(list(zip(roles, texts)), learned_role)
                    for roles, texts in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
            schema = pa.schema([part.schema.field(0), ("transcript", pa.string()), ("loss_spans", _SPANS)])
            yield record_batch(schema, part.column(0), [text for text, _ in made],
                               [[{"start": a, "end": b} for a, b in spans] for _, spans in made])

    return gathered.mapInArrow(run, out)


def read_transcripts(made: DataFrame) -> DataFrame:
    """The inverse of :func:`transcripts`: ``tree_id``, ``roles``, ``texts``, and ``learned``, the
    texts under the loss spans, and ``chars``, the transcript's length."""
    out = made.selectExpr("tree_id", "array('') AS roles", "array('') AS texts", "array('') AS learned", "0L AS chars").schema

    def run(batches):
        for part in in_slices(batches, 500):
            texts = part.column(1).to_pylist()
            turns = [read_transcript(text) for text in texts]
            learned = [[unescape(text[s["start"]:s["end"]]) for s in spans]
                       for text, spans in zip(texts, part.column(2).to_pylist())]
            schema = pa.schema([part.schema.field(0), *[(n, pa.list_(pa.string())) for n in ("roles", "texts", "learned")],
                                ("chars", pa.int64())])
            yield record_batch(schema, part.column(0), [[r for r, _ in t] for t in turns], [[x for _, x in t] for t in turns],
                               learned, [len(text) for text in texts])

    return made.select("tree_id", "transcript", "loss_spans").mapInArrow(run, out)


def transcript_digests(rows: DataFrame) -> DataFrame:
    """Every conversation formatted and read back, as digests: what was said, and what is learned from."""
    messages, links = replies_in_order(rows)
    made = stored(transcripts(messages, leaf_paths(links)), "transcripts")
    turns = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_transcripts(made).select(
        F.col("tree_id").alias("conv_id"), F.size("texts").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"))
