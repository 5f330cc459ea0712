"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import stored

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines equal: blanks stripped at both ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _UPPER.lower())


def drop_shared_lines(docs: DataFrame, text_col: str = "text", min_documents: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """Drop every line whose key has ``min_chars`` characters or more and occurs in at
    least ``min_documents`` documents; the other lines keep their order.

    Returns the input's columns with the text replaced, plus ``n_lines`` (before
    dropping) and ``n_dropped`` (an input column of that name is replaced).  Each row
    counts as one document, whatever its id, and counts once per key however often it
    repeats the line.  A NULL text is treated as empty: one empty line.  An empty
    table gives an empty table.

    Only hashes are shuffled to count keys.  The places of dropped lines come back
    per distinct text, so copies, missing ids and repeated ids need no special care.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    text_key = F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.lit(7), body).alias("b"))
    hashed = stored(docs.select(
        text_key.alias("text_key"),
        F.transform(F.split(body, "\n", -1),
                    lambda line: F.when(F.char_length(line_key(line)) >= min_chars, F.xxhash64(line_key(line))))
        .alias("keys")), "line-keys")
    # stored, so that a join on a very frequent key can be split among tasks
    shared = stored(hashed.select(F.explode(F.array_compact(F.array_distinct("keys"))).alias("key"))
                    .groupBy("key").count().where(F.col("count") >= min_documents).select("key"), "shared-lines")
    places = (hashed.dropDuplicates(["text_key"]).select("text_key", F.posexplode("keys").alias("place", "key"))
              .where(F.col("key").isNotNull())
              .join(shared, "key", "left_semi")
              .groupBy("text_key").agg(F.collect_list("place").alias("dropped")))
    lines = F.split(body, "\n", -1)
    dropped = F.col("_places.dropped")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    text = F.when(dropped.isNull(), body).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    own = [text.alias(c) if c == text_col else F.col(f"_docs.`{c}`")
           for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return docs.alias("_docs").join(places.alias("_places"), text_key == F.col("_places.text_key"), "left").select(
        *own, F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"))
