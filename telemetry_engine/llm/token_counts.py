"""Exact token counts of documents without keeping any token."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from telemetry_engine.llm.texts import id_and_text, text_slices

#: The place before a single space between other characters.  No token of a
#: byte-level tokenizer reaches over it, so the parts are encoded separately.
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")

#: Piece lengths kept per Python worker; the store is emptied beyond that.
KEPT_PIECES = 400_000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    batch_chars: int = 500_000,
) -> DataFrame:
    """Tokens of every document under a byte-level tokenizer file (``.json``).

    Returns ``doc_id, n_bytes, n_tokens``, one row per input row; a null or
    empty text has 0 of both.  Texts are split at safe places, every distinct
    piece of a batch is encoded once, and only its length is kept; batches
    hold about ``batch_chars`` characters, so memory does not follow the
    longest document.  Special strings inside a text count as the tokenizer
    counts them by default; none are added.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        whole = any(" " in t.content or t.lstrip or t.rstrip for t in tokenizer.get_added_tokens_decoder().values())
        known: dict[str, int] = {}

        def learn(pieces: set[str]) -> None:
            batch: list[str] = []
            held = 0
            for piece in pieces:
                batch.append(piece)
                held += len(piece)
                if held >= batch_chars:
                    known.update(zip(batch, map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))))
                    batch, held = [], 0
            known.update(zip(batch, map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))))

        for part, texts in text_slices(batches):
            split = [[text] if whole else _SAFE_CUT.split(text) for text in texts]
            if len(known) > KEPT_PIECES:
                known.clear()
            learn({piece for pieces in split for piece in pieces} - known.keys())
            counts = np.fromiter((sum(map(known.__getitem__, pieces)) for pieces in split), np.int64, len(split))
            n_bytes = pa.compute.binary_length(part.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), n_bytes, pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"]
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, n_bytes long, n_tokens long")
