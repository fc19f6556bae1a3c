"""Byte-level BPE over a corpus: every distinct word is encoded once, however often it occurs.

Texts are cut into pre-tokens. Each block of documents sends its distinct ones,
dealt by hash, so that equal words of all blocks meet, are encoded once and go
back as token ids. The block then puts the ids in the places of its words.
Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlens.llm.blocks import in_blocks, open_block, pack, plan_blocks, unpack
from churnlens.llm.pretokens import SPLIT_PATTERN, split_starts
from churnlens.llm.textscan import hash_spans, scan_texts
from churnlens.llm.token_files import expand

BLOCK_BYTES = 16 << 20  # larger blocks repeat fewer words between them
DECODE_IDS = 1 << 20    # ids decoded at once; one longer text is decoded alone


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (one base64 token and its number per line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _word_spans(part) -> tuple[np.ndarray, np.ndarray]:
    starts = split_starts(part.data, part.bounds)
    return starts, np.append(starts[1:], len(part.data))[:len(starts)]


def _distinct_words(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's distinct pre-tokens in ascending order, their bytes end to end, and their sizes."""
    hashes, pools, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.uint8)], [np.empty(0, np.int64)]
    for part in scan_texts(docs.column("text")):
        starts, ends = _word_spans(part)
        found, first = np.unique(hash_spans(part.data, starts, ends), return_index=True)
        hashes.append(found)
        sizes.append((ends - starts)[first])
        pools.append(expand(part.data, starts[first], sizes[-1], np.arange(len(first))))
    every, first = np.unique(np.concatenate(hashes), return_index=True)
    length = np.concatenate(sizes)
    return every, expand(np.concatenate(pools), np.cumsum(length) - length, length, first), length[first]


def _ask_words(n_buckets: int) -> Callable[[pa.Table], pa.Table]:
    def ask(docs: pa.Table) -> pa.Table:
        hashes, pool, sizes = _distinct_words(open_block(docs))
        bucket = hashes >> np.uint64(64 - (n_buckets.bit_length() - 1))
        edges = np.searchsorted(bucket, np.arange(n_buckets + 1, dtype=np.uint64))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        filled = np.flatnonzero(np.diff(edges))
        block = docs.column("block")[0].as_py()
        return pa.table({
            "bucket": pa.array(filled), "block": pa.array([block] * len(filled), pa.int64()),
            "words": pa.array([pack(pool[ends[edges[b]]:ends[edges[b + 1]]]) for b in filled], pa.binary()),
            "sizes": pa.array([pack(sizes[edges[b]:edges[b + 1]].astype("<u4")) for b in filled], pa.binary())})

    return ask


def _encode_words(ranks: dict[bytes, int]) -> Callable[[pa.Table], pa.Table]:
    def encode(asked: pa.Table) -> pa.Table:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        ids_of: dict[bytes, list[int]] = {}
        ids, counts = [], []
        for words, sizes in zip(asked.column("words").to_pylist(), asked.column("sizes").to_pylist()):
            pool, ends = unpack(words, "u1").tobytes(), np.cumsum(unpack(sizes, "<u4")).tolist()
            own = []
            for start, end in zip([0, *ends], ends):
                word = pool[start:end]
                if word not in ids_of:
                    ids_of[word] = encoding.encode_ordinary(word.decode())
                own.append(ids_of[word])
            ids.append(pack(np.array([i for word in own for i in word], dtype="<u4")))
            counts.append(pack(np.array([len(word) for word in own], dtype="<u4")))
        return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"),
                         "ids": pa.array(ids, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return encode


def _place_ids(docs: pa.Table, replies: pa.Table) -> pa.Table:
    """Put the ids of its words, which arrive in the order of their hashes, into each text."""
    docs, replies = open_block(docs), replies.sort_by("bucket")
    none = [np.empty(0, dtype="<u4")]
    ids = np.concatenate([unpack(x, "<u4") for x in replies.column("ids").to_pylist()] or none)
    counts = np.concatenate([unpack(x, "<u4") for x in replies.column("counts").to_pylist()] or none).astype(np.int64)
    hashes = np.unique(np.concatenate([np.unique(hash_spans(part.data, *_word_spans(part)))
                                       for part in scan_texts(docs.column("text"))] or [np.empty(0, np.uint64)]))
    offsets = np.cumsum(counts) - counts
    found, sizes = [], []
    for part in scan_texts(docs.column("text")):
        starts, ends = _word_spans(part)
        which = np.searchsorted(hashes, hash_spans(part.data, starts, ends))
        text = np.searchsorted(part.bounds, starts, side="right") - 1
        size = np.bincount(text, weights=counts[which], minlength=part.n_texts).astype(np.int64)
        bounds = np.concatenate([[0], 4 * np.cumsum(size)]).astype(np.int32)
        data = np.ascontiguousarray(expand(ids, offsets, counts, which))
        found.append(pa.Array.from_buffers(pa.binary(), part.n_texts, [None, pa.py_buffer(bounds), pa.py_buffer(data)]))
        sizes.append(size)
    return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": pa.array(np.concatenate(sizes or [np.empty(0, np.int64)])),
                     "ids": pa.chunked_array(found, pa.binary())})


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text: `doc_id`, `n_tokens` and `ids` (unsigned 32-bit little-endian integers).

    Special tokens are ordinary text. A null or empty text has no ids. There is
    one row per row of docs, repeated ones included; other columns are ignored.
    """
    n_blocks, n_buckets = plan_blocks(docs, BLOCK_BYTES)
    blocks = in_blocks(docs, n_blocks)
    words = (blocks.groupBy("block").applyInArrow(_ask_words(n_buckets), "bucket long, block long, words binary, sizes binary")
             .groupBy("bucket").applyInArrow(_encode_words(ranks), "block long, bucket long, ids binary, counts binary"))
    return (blocks.groupBy("block").cogroup(words.groupBy("block"))
            .applyInArrow(_place_ids, "doc_id long, n_tokens long, ids binary"))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes that the token ids in `ids` stand for; all other columns stay."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("token ids must run from 0 without gaps")
    columns = [c for c in encoded.columns if c != "decoded"]
    at = columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        pool, offsets = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            row = 0
            while row < batch.num_rows:
                ids, rows, n = [], 0, 0
                while row + rows < batch.num_rows and (not rows or n < DECODE_IDS):
                    ids.append(np.frombuffer(batch.column(at)[row + rows].as_buffer() or b"", dtype="<u4"))
                    n, rows = n + len(ids[-1]), rows + 1
                every = np.concatenate(ids)
                ends = np.concatenate([[0], np.cumsum(sizes[every])])
                bounds = ends[np.concatenate([[0], np.cumsum([len(x) for x in ids])])].astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(bounds),
                                                                 pa.py_buffer(expand(pool, offsets, sizes, every))])
                part = batch.slice(row, rows)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*columns, "decoded"])
                row += rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*columns).schema)
    return encoded.select(*columns).mapInArrow(decode, f"{fields}, decoded binary")
