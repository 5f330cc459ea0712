"""Tokenizer alignment against a token-by-token version, for whole texts and for texts cut into ranges."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millwright.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up: blanks, special-token strings, characters of several bytes, an unbroken run, repeats.
TEXTS = ["The tokenizers disagree here, don't they?", None, "", "  two  blanks\n\ttab", "a<|endoftext|>b </s> <unk>", "日本語のテキスト 🎉 naïve",
         "x" * 700, "▁ odd mark", "if (x) {\r\n  y();\r\n\r\n} \r", "a\n\n  b \u3000c\xa0 d \r\n", "The tokenizers disagree here, don't they?", "Überraschung " * 60, " ", " no break"]


def slow(texts):
    """Groups, links and their counts by comparing every token with every other."""
    a_side, b_side = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_side.encode_special_tokens = True
    spell = {c: b for c, b in alignment.TokenizerPair(*PATHS).a.pieces.items()}
    every = []
    for text in texts:
        tokens = []
        if text:
            a = [(i, spell[i]) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                  else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text)]
            if all(b"".join(x for _, x in side) == (" " + text).encode() for side in (a, b)):
                for side in (a, b):
                    at, spans = 0, []
                    for i, x in side:
                        spans.append((i, at, at + len(x)))
                        at += len(x)
                    tokens.append(spans)
        every.append(tokens or [[], []])
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in every]
    total = Counter(pair for found in links for pair in found)
    best = {}
    for (_, j), n in total.items():
        best[j] = max(best.get(j, 0), n)
    out = []
    for (a, b), found in zip(every, links):
        shared = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(j) for j, _, f in b if low < f <= high)
                  for low, high in zip([0, *shared], shared)]
        out.append((";".join(groups), len(a), len(b), len(shared), len(found), sum(total[p] == best[p[1]] for p in found),
                    sum(total[p] for p in found)))
    return out


@pytest.mark.parametrize("settings", [{}, {"range_bytes": 16, "frequent_pairs": 5}, {"range_bytes": 300}])
def test_equals_token_by_token_comparison(spark, settings):
    docs = spark.createDataFrame([(i if i != 11 else None, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    got = {r[0]: tuple(r[1:]) for r in alignment.align_documents(docs, *PATHS, **settings).collect()}
    for i, want in enumerate(slow(TEXTS)):
        assert got[i if i != 11 else None] == want, TEXTS[i]


def test_fragments_join_in_any_order():
    pair = alignment.TokenizerPair(*PATHS)
    tokens = pair.tokens(*(ids for ids, _ in pair.encode([" Unbelievably antidisestablishmentarian words " * 20 + "x" * 90])))
    pieces = []
    for end in range(7, 1100, 7):
        here, tokens = tokens.split(end)
        pieces.append(alignment.fragment(here))
    left = pieces[0]
    for piece in pieces[1:]:
        left = left + piece
    while len(pieces) > 1:
        pieces = [sum(pieces[i + 1:i + 3], pieces[i]) for i in range(0, len(pieces), 3)]
    assert left.closed.groups == pieces[0].closed.groups and left.closed.counts.sum() == pieces[0].closed.counts.sum()


def test_no_rows_or_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "\u2581 is not given back")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in alignment.align_documents(docs, *PATHS).collect()} == {("", 0, 0, 0, 0, 0, 0)}
    assert alignment.align_documents(docs.where("false"), *PATHS).count() == 0


def test_texts_are_encoded_once(spark, tmp_path):
    """Once their links are counted, texts are not read again: the result comes from the stored ids."""
    source = str(tmp_path / "documents")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(source)
    files = alignment.align_documents(spark.read.parquet(source), *PATHS).inputFiles()
    assert files and not [name for name in files if source in name]


def test_words_read_as_one_text_have_the_same_ids():
    pair = alignment.TokenizerPair(*PATHS)
    # Made up: marks, digits, contractions, several blanks, a special-token string, characters of several bytes.
    words = [" don't", " 's", "\n\n  x", "\t12,345.67", " <|endoftext|>", " 日本語", " 🎉!", " a　b", "  Überraschung...", " CHOU!!", " é", " -"]
    for lot in (words, words[:3] + [" ▁ is-not-given-back"] + words[3:]):
        single = [pair.encode([word]) for word in lot]
        for side, (ids, counts) in enumerate(pair.encode(lot, joined=True)):
            assert counts.tolist() == [int(found[side][1][0]) for found in single]
            assert ids.tolist() == [i for found in single for i in found[side][0].tolist()]
