"""Pack tokenized documents into sequences of at most 1,024 tokens.

Documents are cut into full sequences; what is left over at their ends is
packed by Karmarkar-Karp multiway differencing. Each leftover piece starts as a
partition of its own into windows; the two partitions with the largest imbalance
are merged again and again, the fullest windows of one onto the emptiest of the
other, until one near-equal partition remains. If a window exceeds the capacity,
the differencing is repeated with more windows.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.workspace import stored
from chandlery.sources.tables import read_table

CAPACITY = 1024
# Leftovers are cut into pieces of at most this many tokens, so that windows can be filled evenly.
LARGEST_PIECE = 256
# Pieces packed together in one group.
GROUP_PIECES = 600
END_OF_DOCUMENT = 0

# White-space characters in a row from which a text takes the slower encoder: the fast one gives up on a million.
LONG_SPACE = 50_000

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def byte_level_encoder(tokenizer_json: str):
    """An encoder with the vocabulary of a byte-level BPE ``tokenizer.json``
    whose ids are the merge ranks. An added token in a text, such as
    ``<|endoftext|>``, is encoded as its single id."""
    import tiktoken

    tokenizer = json.loads(tokenizer_json)
    added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def cut(tokens: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full sequences, then the rest
    in equal parts of at most ``LARGEST_PIECE``."""
    full = tokens // CAPACITY
    pieces = [(i * CAPACITY, CAPACITY) for i in range(full)]
    start, rest = full * CAPACITY, tokens % CAPACITY
    parts = -(-rest // LARGEST_PIECE)
    for k in range(parts):
        length = (rest - (start - full * CAPACITY)) // (parts - k)
        pieces.append((start, length))
        start += length
    return pieces


def token_pieces(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize every document and cut it into pieces of ``PIECE_SCHEMA``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encoder, patient = byte_level_encoder(tokenizer_json), None
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        for batch in batches:
            rows, owners = [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
                    patient = patient or Tokenizer.from_str(tokenizer_json)
                    ids = patient.encode(text, add_special_tokens=False).ids
                else:
                    ids = encoder.encode_to_numpy(text, allowed_special="all")
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                for start, length in cut(len(ids)):
                    rows.append((start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids)))
                    owners.append(i)
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), *(pa.array(c) for c in columns)], names
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Karmarkar-Karp multiway differencing: the window of each item."""
    # A partition's sums fall from its first slot to its last; an item alone fills slot 0.
    sums = [np.pad([size], (0, windows - 1)) for size in sizes]
    heap = [(-size, i) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = sums[a] + sums[b][::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(merged[-1] - merged[0]), len(sums)))
        sums.append(merged - merged[-1])
        sums[a] = sums[b] = None
    # From the last merge back to the items: which window each slot became.
    slots = {len(sums) - 1: np.arange(windows)}
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        a, b, order = merges[node - len(sizes)]
        slots[a] = np.empty(windows, np.int64)
        slots[a][order] = slots.pop(node)
        slots[b] = slots[a][::-1]
    return np.array([slots[i][0] for i in range(len(sizes))], np.int64)


def pack(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The window of each item, in near-equal windows of at most ``capacity``."""
    # Windows differ by a few tokens, so a mean just under the capacity would not fit.
    windows = -(-int(sizes.sum()) // (capacity - capacity // 200))
    while len(sizes):
        packed = differencing(sizes, windows)
        over = np.bincount(packed, sizes).max() - capacity
        if over <= 0:
            return packed
        windows += max(1, int(windows * over / capacity / 2))
    return np.zeros(0, np.int64)


def pack_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``) into sequences.

    Every document ends with token 0; a null or empty text is that token alone.
    Documents may share an id or have none. Each token lies in exactly one
    piece. Other columns are ignored; an empty table gives no rows.

    Returns ``PIECE_SCHEMA`` with ``sequence_id`` and ``offset``, the piece's
    place in its sequence.
    """
    spark = documents.sparkSession
    pieces = stored(
        token_pieces(documents, tokenizer_file).withColumn("piece", F.monotonically_increasing_id()), "token-pieces"
    )
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("piece", ignore_index=True)
        lengths = frame["length"].to_numpy()
        full = lengths == CAPACITY
        sequence = np.cumsum(full) - 1
        sequence[~full] = full.sum() + pack(lengths[~full])
        order = np.argsort(sequence, kind="stable")
        filled = np.cumsum(lengths[order]) - lengths[order]
        starts = np.flatnonzero(np.diff(sequence[order], prepend=-1))
        offset = np.empty(len(frame), np.int64)
        offset[order] = filled - np.repeat(filled[starts], np.diff(np.append(starts, len(frame))))
        first = int(frame["group"].iloc[0]) << 32
        return frame[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].assign(
            sequence_id=sequence + first, offset=offset
        )

    # Ids travel as text: pandas would round large ones in a column that also has nulls.
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups))).withColumn(
        "doc_id", F.col("doc_id").cast("string")
    )
    filled = grouped.groupBy("group").applyInPandas(
        fill, f"{PIECE_SCHEMA.replace('doc_id long', 'doc_id string')}, sequence_id long, offset long"
    )
    return filled.withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed with the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
