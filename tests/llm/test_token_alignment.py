"""Token alignment against whole texts encoded one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from peerlens.llm import token_alignment
from tests.conftest import data_dir

PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts: blanks of all kinds, marks that a tokenizer rewrites, special tokens as plain text, copies.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "two  spaces   and\n\n    indented\tcode\r\n", "\n x", "x \n  y z 　w", "low▁line",
    "<|endoftext|> and <s> </s> <unk>", "zero\x00byte", "don't 'tis 1234567 $9.99!!!", "Größe, naïve café — “quotes”…", "日本語のテキスト です。", "🙂🙃 👩‍👩‍👧",
    "é ﬁn", "same text here", "same text here", "same text here", "word " * 3000, "ab" * 5000, "﻿start", "x\x1c y\x85 z",
]


def _expected(texts):
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = {ByteLevel().decode([c]): c.encode("latin-1", "ignore") for c in map(chr, range(0x21, 0x7F))}
    assert letters["A"] == b"A"
    links, rows = [], []
    for text in texts:
        own, groups = Counter(), []
        first = a.encode(" " + text, add_special_tokens=False) if text else None
        if text:
            whole = (" " + text).encode()
            second = b.encode(text)
            pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in second for p in [b.id_to_piece(i)]]
            if b"".join(pieces) == whole:
                ends, at = {}, 0
                for i, piece in zip(second, pieces):
                    ends[at := at + len(piece)] = i
                group_a, group_b, at, seen = [], [], 0, 0
                ordered = iter(ends.items())
                for i, token in zip(first.ids, first.tokens):
                    at += len(token)  # a byte-level vocabulary has one character for each byte
                    group_a.append(i)
                    while seen < at and (item := next(ordered, None)):
                        seen = item[0]
                        group_b.append(item[1])
                    if seen == at:
                        groups.append((group_a, group_b))
                        group_a, group_b = [], []
                assert not group_a and not group_b
        for x, y in groups:
            own.update((i, j) for i in x for j in y)
        links.append(own)
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), own.total(),
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    documents = Counter(pair for own in links for pair in own)
    best = Counter()
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(*row, sum(n for pair, n in own.items() if documents[pair] == best[pair[0]]), sum(n * documents[pair] for pair, n in own.items()))
            for row, own in zip(rows, links)]


def _found(df):
    return Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in df.collect())


@pytest.mark.parametrize("segment", [40, token_alignment.SEGMENT_CHARS])
def test_alignment_of_odd_texts(spark, monkeypatch, segment):
    monkeypatch.setattr(token_alignment, "SEGMENT_CHARS", segment)
    rng = random.Random(segment)
    texts = TEXTS + ["".join(rng.choices(" \n\tab.,'é世1  ", k=rng.randint(1, 60))) for _ in range(150)]
    ids = [None if i % 17 == 5 else i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 1, "k", 2) for i, t in zip(ids, texts)], "doc_id long, text string, block int, key string, pair int")
    assert _found(token_alignment.align_documents(docs, *PATHS)) == Counter((i, *row) for i, row in zip(ids, _expected(texts)))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, *PATHS).collect() == []


def test_stored_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    assert _found(token_alignment.align_documents(docs, *PATHS)) == Counter((r.doc_id, *row) for r, row in zip(rows, _expected([r.text for r in rows])))
