"""Token ids of whole documents, cut into pieces of bounded length."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS_AT_ONCE = 200

PIECES = "doc_id long, piece int, start long, length long, ids binary"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file, as a fast encoder.

    Such files write each byte as one printable character: printable Latin-1
    bytes as themselves, the others from code point 256 on.  Ids follow the
    order of the merges, so they serve as merge ranks.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): number
        for token, number in described["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """``(start, end)`` of each piece: all hold ``most`` tokens, but the first may hold fewer."""
    return [(max(0, end - most), end) for end in range(length % most or most, length + 1, most)]


def token_pieces(
    documents: DataFrame, tokenizer_path: str, most: int = 1024, end_id: int = 2, id_type: str = "<u4"
) -> DataFrame:
    """Every document as token ids followed by ``end_id``, in pieces of at most ``most`` tokens.

    Reads ``doc_id`` and ``text`` (null: empty) and ignores other columns.
    Returns ``doc_id, piece`` (from 0)``, start`` (tokens before the piece)``,
    length, ids`` (the ids in ``id_type``, little-endian).  Repeated rows give
    repeated pieces; an empty table gives none.  ``tokenizer_path`` must exist
    on every machine.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end_id).astype(id_type)
                    rows += [
                        (doc_id, i, start, end - start, ids[start:end].tobytes())
                        for i, (start, end) in enumerate(cut(len(ids), most))
                    ]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, names=PIECE_NAMES)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, PIECES)


PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
