"""Token counts, encoding, packing and personal data against plain Python on small hand-built rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import bpe, packing, pii, token_counts
from riskloom.llm.tokenizers import safe_pieces

TEXTS = [
    None, "", " ", "\n", "a", "plain words, twice. plain words, twice.", "l'été  déjà\t\tvu  \n\n fin ", "don't I'll we've",
    "<|endoftext|>", "stop!<|endoftext|> go  <|endoftext|>", "汉字 と かな 🙂🙂 é", "x" * 3000, "12 345,6789 -- ***",
    " ".join(["word"] * 40_000), "one two " * 9 + "  wide", "\x00 nul \r\n",
]


def file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def documents(spark):
    """Every text once, the last rows again, one without an id, and columns that clash with results."""
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 7), (None, TEXTS[6], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int")


def by_id(rows):
    return sorted(rows, key=str)


def test_counts_equal_whole_text_encoding(documents):
    path = file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.token_counts(documents, path).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(model.encode(r.text or "")))


def test_long_texts_are_cut_without_changing_tokens():
    model = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    text = "Some words,  then more.\n" * 50 + "and so on"
    pieces = list(safe_pieces(text, 30))
    assert len(pieces) > 10
    assert [i for p in pieces for i in model.encode(p)] == model.encode(text)


def test_encoding_equals_the_tokenizer_and_decodes_back(documents):
    reference = Tokenizer.from_file(file("byte_bpe_50k.json"))
    ranks = file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(documents, ranks, chunk_bytes=5_000)
    got = by_id((r.doc_id, r.ids, r.decoded) for r in bpe.decode(encoded, ranks).collect())
    want = [(r.doc_id, reference.encode(r.text or "", add_special_tokens=False).ids, r.text or "") for r in documents.collect()]
    assert got == by_id(want)


def test_packing_keeps_every_id_and_fills_sequences(documents):
    reference = Tokenizer.from_file(file("byte_bpe_50k.json"))
    pieces = packing.pack_documents(documents, file("byte_bpe_50k.tiktoken"), capacity=64, n_open=3).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for group in sequences.values():
        group.sort(key=lambda p: p.offset)
        lengths = [p.length for p in group]
        assert [p.offset for p in group] == [sum(lengths[:i]) for i in range(len(lengths))]
        assert sum(lengths) <= 64 and sum(lengths).bit_count() == 1
    ids = {i: reference.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    assert sum(p.length for p in pieces) == sum(map(len, ids.values())) + len(ids[5]) + len(ids[6])
    for i, own in ids.items():
        found = sorted({(p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces if p.doc_id == i})
        for start, length, crc, total in found:
            assert total == len(own)
            assert crc == zlib.crc32(np.array(own[start : start + length], dtype="<u4").tobytes())
        assert {j for start, length, _, _ in found for j in range(start, start + length)} == set(range(len(own)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    ranks = file("byte_bpe_50k.tiktoken")
    assert token_counts.token_counts(none, file("piece_bpe_32k.model")).count() == 0
    assert bpe.encode_documents(none, ranks).count() == 0
    assert packing.pack_documents(none, ranks).count() == 0
    assert pii.find_personal_data(none).count() == 0


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def test_spans_equal_plain_patterns_on_random_text(spark):
    """Invented strings of the characters the patterns are made of, so that matches touch and overlap."""
    rng = random.Random(5)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "_", "0", "255", "256", "1", "0007", "é", "🙂", "\n",
             "4111 1111 1111 1111", "4111111111111111", "a@b.c", "10.0.0.1", "+1 (456) 555-2186", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)] + [None, "", "1 " * 50_000, "a" * 200_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in pii.find_personal_data(df).select("text", "pii").collect():
        want = [(k, m.start(), m.end()) for k, p, valid in PLAIN for m in re.finditer(p, r.text or "") if valid(m.group())]
        assert [(s.kind, s.start, s.end) for s in r.pii if s.kind in ("email", "ip", "card", "phone")] == want


def test_checksums_context_and_masks(spark):
    """Made-up personal data: published sample account numbers and reserved phone numbers."""
    df = spark.createDataFrame([
        ("bank account GB82 WEST 1234 5698 7654 32 now",), ("bank account GB83 WEST 1234 5698 7654 32 now",),
        ("call (212) 555-0142 today",), ("lot (212) 555-0142 today",), ("é a@b.co, 1.2.3.4!",), (None,),
    ], "text string")
    found = pii.find_personal_data(df)
    kinds = [[s.kind for s in r.pii] for r in found.collect()]
    assert kinds == [["iban"], [], ["local_phone"], [], ["email", "ip"], []]
    masked = [r.text for r in pii.mask_personal_data(found).select(F.col("text")).collect()]
    assert masked[0] == "bank account [iban] now" and masked[3] == "lot (212) 555-0142 today"
    assert masked[4] == "é [email], [ip]!" and masked[5] is None


def test_context_words_reach_past_other_numbers_and_back(spark):
    """Made-up phone numbers."""
    texts = ["call 555-123-4567 or 555-987-6543", "555-123-4567 (mobile)", "555-123-4567 or 555-987-6543, by phone",
             "lot 555-123-4567 or 555-987-6543", "call" + " " * 40 + "555-123-4567" + " " * 40 + "call"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.pii] for r in pii.find_personal_data(df).collect()}
    assert found == {0: [(5, 17), (21, 33)], 1: [(0, 12)], 2: [(0, 12), (16, 28)], 3: [], 4: []}


def test_context_inside_other_words_does_not_count(spark):
    """Made-up numbers beside words that only contain a context word."""
    df = spark.createDataFrame([("Basically lot 555 123 4567",), ("Telephone 555 123 4567",)], "text string").coalesce(1)
    assert [len(r.pii) for r in pii.find_personal_data(df).collect()] == [0, 1]
