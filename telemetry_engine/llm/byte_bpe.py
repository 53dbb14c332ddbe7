"""Byte-level BPE encoding and decoding by tree reduction.

A piece of bytes is encoded by halves.  Two encoded neighbours are joined by
encoding the bytes around their border again, in a window that grows until its
outermost tokens come out as they were.  A token sequence is the BPE encoding
of its bytes exactly if every two neighbouring tokens are the encoding of
their own bytes; with the outermost tokens unchanged all pairs outside the
window are as before, so nothing beyond it can change.  Joining is
associative, and decoding is the concatenation of the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemetry_engine.llm.texts import id_and_text, text_slices

#: How a text is split before encoding; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Letters and numbers, as hexadecimal ranges, that newer Unicode tables have and the tokenizer's don't.
NEW_LETTERS = (
    "558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959 "
    "10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11df1 16ea0-16eb8 16ebb-16ed3 16ff2-16ff3 187f8-187ff 18cd6-18cda "
    "18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 "
    "1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e "
    "2cea2-2cead 323b0-33479 3d000-3fc3f "
)
NEW_NUMBERS = (
    "11de0-11de9 1246f 12475-1247f 12550-12686 16ff4-16ff6 "
)

#: Bytes up to which merges are made directly, without halving.
LEAF_BYTES = 12

#: Bytes from which a window keeps its pairs in a heap, and pieces are not kept.
LONG_BYTES = 192

#: Encoded pieces kept per Python worker; the store is emptied beyond that.
KEPT_PIECES = 400_000


def _as_class(ranges: str) -> str:
    return "[" + "".join("-".join(f"\\U{int(end, 16):08x}" for end in part.split("-")) for part in ranges.split()) + "]"


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Splits a text by the pattern, with letters and numbers as the tokenizer knows them."""
    import regex

    known = pattern.replace(r"\p{L}", rf"[\p{{L}}--{_as_class(NEW_LETTERS)}]").replace(r"\p{N}", rf"[\p{{N}}--{_as_class(NEW_NUMBERS)}]")
    usual, exact = regex.compile(pattern).findall, regex.compile("(?V1)" + known).findall
    has_new = re.compile(_as_class(NEW_LETTERS + NEW_NUMBERS)).search  # hardly any text has
    return lambda text: exact(text) if has_new(text) else usual(text)


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token ranks from the lines ``base64(token) rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PieceEncoder(dict):
    """Packed ids (little-endian, 32 bits each) of each piece of text, made on first use."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        data = piece.encode("utf-8")
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else self.encode(data)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(data) <= LONG_BYTES:
            self[piece] = packed
        return packed

    def encode(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.encode(data[:middle]), self.encode(data[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of ``left`` followed by those of ``right``."""
        i = j = 1
        while True:
            window = self.merge(self.decode(left[-i:] + right[:j]))
            left_holds = i >= len(left) or window[0] == left[-i]
            right_holds = j >= len(right) or window[-1] == right[j - 1]
            if left_holds and right_holds:
                return left[:-i] + window + right[j:]
            if not left_holds:
                i = min(len(left), 2 * i + 1)
            if not right_holds:
                j = min(len(right), 2 * j + 1)

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbours whose union has the lowest rank, leftmost first, until none has one."""
        ranks = self.ranks
        if len(data) > LONG_BYTES:
            return self._merge_long(data)
        get = ranks.get
        cuts = list(range(len(data) + 1))
        pairs = [get(data[i:i + 2], _NONE) for i in range(len(data) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == _NONE:
                break
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = get(data[cuts[i - 1]:cuts[i + 1]], _NONE)
            if i < len(pairs):
                pairs[i] = get(data[cuts[i]:cuts[i + 2]], _NONE)
        return [ranks[data[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, data: bytes) -> list[int]:
        """``merge`` with a heap of pairs, for windows that had to grow far."""
        ranks, n = self.ranks, len(data)
        end = list(range(1, n + 1))  # of the part that starts here; 0 once merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(data[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(data[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i:end[i]]])
            i = end[i]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_NONE = 1 << 62
_encoders: dict[int, PieceEncoder] = {}


def _encoder(ranks_data: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that its known pieces serve later tasks too."""
    key = hash(ranks_data)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(parse_ranks(ranks_data))
    return _encoders[key]


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    keep_ids: bool = False,
) -> DataFrame:
    """Encode every document, then decode its ids again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per
    input row, and with ``keep_ids`` also ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded`` (the text made from them).  Null and
    empty texts have no tokens.  Every single byte must have a rank.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * keep_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        pieces = splitter(pattern)
        for part, texts in text_slices(batches):
            columns: list[list] = [[] for _ in names[1:]]
            for text in texts:
                packed = b"".join(map(encoder.__getitem__, pieces(text)))
                ids = np.frombuffer(packed, "<u4").tolist()
                decoded = encoder.decode(ids)
                row = [len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()]
                if keep_ids:
                    row += [packed, decoded.decode("utf-8")]
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary, decoded string" * keep_ids
    return id_and_text(docs, id_col, text_col).mapInArrow(encode, schema)
