"""Loading public tokenizer files so that every task can use them.

The driver reads the file once and ships its bytes with the function (a
vocabulary is at most a few MB), so executors need no copy of it. Built
tokenizers are kept per Python worker.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import sentencepiece
import tiktoken

#: Split pattern of the byte-level vocabularies: contractions, words, numbers, punctuation, white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"

_SPACE_IN_PROSE = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def byte_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of ``base64 id``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-level BPE whose end-of-text string, found in a text, is the id after the last rank."""
    table = byte_ranks(ranks)
    return tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=table,
                             special_tokens={END_OF_TEXT: len(table)})


def safe_pieces(text: str, chars: int) -> Iterator[str]:
    """Cut a long text at single spaces between letters, each piece at least ``chars`` long but the last.

    The space is dropped: a sentencepiece model puts one before every text it
    encodes, and none of its pieces reaches across a space, so the pieces'
    tokens are those of the whole text.
    """
    start = 0
    while len(text) - start > chars and (cut := _SPACE_IN_PROSE.search(text, start + chars)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]
