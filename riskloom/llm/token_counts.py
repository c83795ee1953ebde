"""Token counts of whole texts, for budgeting a corpus before it is tokenized.

Only lengths leave the Arrow function. Inside it, texts are encoded in batches
balanced by size, and long texts are cut at boundaries no token can cross, so
memory follows the batch size and not the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tokenizers import piece_model, read_file, safe_pieces

PIECE_CHARS = 50_000
BATCH_CHARS = 500_000


def count_tokens(texts: pd.Series, model: bytes) -> np.ndarray:
    """Tokens of each text, without begin or end marks; 0 for null."""
    encoder = piece_model(model)
    counts = np.zeros(len(texts), dtype=np.int64)
    pieces: list[str] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        np.add.at(counts, owners, [len(ids) for ids in encoder.encode(pieces, num_threads=1)])
        pieces.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for piece in safe_pieces(text or "", PIECE_CHARS):
            pieces.append(piece)
            owners.append(i)
            size += len(piece)
            if size >= BATCH_CHARS:
                flush()
                size = 0
    if pieces:
        flush()
    return counts


def token_counts(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of column ``text`` to every row.

    Null counts as empty: 0 and 0. Columns of these names are replaced. Rows,
    repeated ones included, map one to one; nothing is shuffled.
    """
    model = read_file(model_file)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(count_tokens(texts, model))

    return df.withColumns({
        "n_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"),
        "n_tokens": tokens(F.col(text)),
    })
