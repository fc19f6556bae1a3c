"""Substring deduplication: cut passages that an earlier document already has.

A passage of WINDOW words that two documents share would be found by comparing
the hashes of all their windows. To look at fewer, short anchors are hashed only
where a word's position modulo PERIOD lies in a difference cover: any two
positions then reach such places after the same number of steps, so documents
that share a passage share an anchor within it. Full windows are compared only
around anchors that occur in several documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.blocks import in_blocks, open_block, pack, plan_blocks, unpack
from churnlens.llm.textscan import TextSlice, hash_windows, scan_texts
from churnlens.llm.token_files import expand

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)  # the differences of COVER are all numbers below PERIOD
ANCHOR = WINDOW - PERIOD + 1  # fits into a window at any of PERIOD places

_REPLY = "block long, bucket long, reply binary"


def _anchors(part: TextSlice, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the anchors of a slice."""
    first, found = part.windows(hashes, ANCHOR)
    within = (first - part.word_bounds[part.word_text()[first]]) % PERIOD
    chosen = np.isin(within, COVER)
    return first[chosen], found[chosen]


def _is_known(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted known ones; the time it takes follows the values, not the known ones."""
    return known.take(np.searchsorted(known, values), mode="clip") == values if len(known) else np.zeros(len(values), dtype=bool)


def _by_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted hashes; a bucket is a range of their highest bits."""
    edges = np.arange(1, n_buckets, dtype=np.uint64) << np.uint64(64 - (n_buckets.bit_length() - 1))
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


class _Block:
    """The documents of a block, slice by slice, and what it asks about them."""

    def __init__(self, table: pa.Table):
        self.table = open_block(table)
        ids = self.table.column("doc_id").to_numpy()
        self.known = ~np.asarray(self.table.column("doc_id").is_null())
        self.doc_ids = np.where(self.known, ids, 0).astype(np.int64)

    def slices(self):
        for part in scan_texts(self.table.column("text")):
            yield part, part.word_hashes(), part.first + part.word_text()

    def anchor_hashes(self) -> np.ndarray:
        """Sorted anchor hashes: one entry each, two if several documents of the block have it."""
        hashes, docs = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
        for part, words, row in self.slices():
            first, found = _anchors(part, words)
            usable = self.known[row[first]]
            hashes.append(found[usable])
            docs.append(self.doc_ids[row[first[usable]]])
        hashes, docs = np.concatenate(hashes), np.concatenate(docs)
        order = np.argsort(hashes, kind="stable")
        hashes, docs = hashes[order], docs[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, dtype=np.int64)
        several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts) if len(starts) else starts > 0
        return np.repeat(hashes[starts], 1 + several)

    def windows(self, shared: np.ndarray):
        """Per slice: first word, hash and document row of the windows that hold a shared anchor."""
        for part, words, row in self.slices():
            first, found = _anchors(part, words)
            at = first[_is_known(found, shared)]
            near = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(at - (WINDOW - ANCHOR), 0), 1)
            np.subtract.at(near, at + 1, 1)
            inside = np.cumsum(near[:-1]) > 0
            every = hash_windows(words, WINDOW)
            inside = inside[:len(every)] & (row[:len(every)] == row[WINDOW - 1:][:len(every)])
            start = np.flatnonzero(inside)
            yield part, row, start, every[start]

    def window_hashes(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct window hashes and the smallest doc_id of the block that has each."""
        hashes, docs = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
        for _, row, start, found in self.windows(shared):
            usable = self.known[row[start]]
            hashes.append(found[usable])
            docs.append(self.doc_ids[row[start[usable]]])
        hashes, docs = np.concatenate(hashes), np.concatenate(docs)
        order = np.argsort(hashes, kind="stable")
        hashes, docs = hashes[order], docs[order]
        if not len(hashes):
            return hashes, docs
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        return hashes[starts], np.minimum.reduceat(docs, starts)


def _replies(table: pa.Table) -> dict[int, bytes]:
    return dict(zip(table.column("bucket").to_pylist(), table.column("reply").to_pylist()))


def _shared_anchors(hashes: np.ndarray, replies: dict[int, bytes], n_buckets: int) -> np.ndarray:
    edges = _by_bucket(hashes, n_buckets)
    found = [np.empty(0, dtype=np.uint64)]
    for bucket, reply in replies.items():
        own = hashes[edges[bucket]:edges[bucket + 1]]
        found.append(own[np.unpackbits(np.frombuffer(reply, dtype=np.uint8), count=len(own)).astype(bool)])
    return np.unique(np.concatenate(found))


def _ask_anchors(n_buckets: int) -> Callable[[pa.Table], pa.Table]:
    def ask(table: pa.Table) -> pa.Table:
        hashes = _Block(table).anchor_hashes()
        edges = _by_bucket(hashes, n_buckets)
        filled = np.flatnonzero(np.diff(edges))
        low = (hashes >> np.uint64(64 - 32 - (n_buckets.bit_length() - 1))).astype(np.uint32)
        return pa.table({"bucket": pa.array(filled), "block": pa.array([table.column("block")[0].as_py()] * len(filled), pa.int64()),
                         "asked": pa.array([pack(low[edges[b]:edges[b + 1]]) for b in filled], pa.binary())})

    return ask


def _answer_anchors(table: pa.Table) -> pa.Table:
    """Marks which anchors of each block occur in several documents."""
    asked = [unpack(x, "<u4") for x in table.column("asked").to_pylist()]
    values = np.sort(np.concatenate(asked))
    shared = np.unique(values[1:][values[1:] == values[:-1]])
    reply = [np.packbits(_is_known(x, shared)).tobytes() for x in asked]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "reply": pa.array(reply, pa.binary())})


def _ask_windows(n_buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows or not replies.num_rows:
            return pa.table({"bucket": pa.array([], pa.int64()), "block": pa.array([], pa.int64()),
                             "asked": pa.array([], pa.binary()), "least": pa.array([], pa.binary())})
        block = _Block(docs)
        hashes, least = block.window_hashes(_shared_anchors(block.anchor_hashes(), _replies(replies), n_buckets))
        edges = _by_bucket(hashes, n_buckets)
        filled = np.flatnonzero(np.diff(edges))
        cut = [slice(edges[b], edges[b + 1]) for b in filled]
        return pa.table({"bucket": pa.array(filled), "block": pa.array([docs.column("block")[0].as_py()] * len(filled), pa.int64()),
                         "asked": pa.array([pack(hashes[c]) for c in cut], pa.binary()),
                         "least": pa.array([pack(least[c]) for c in cut], pa.binary())})

    return ask


def _answer_windows(table: pa.Table) -> pa.Table:
    """Tells each block, for its windows that several documents have, the smallest doc_id that has them."""
    asked = [unpack(x, "<u8") for x in table.column("asked").to_pylist()]
    least = [unpack(x, "<i8") for x in table.column("least").to_pylist()]
    values, docs = np.concatenate(asked), np.concatenate(least)
    order = np.lexsort((docs, values))
    values, docs = values[order], docs[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    distinct, first = values[starts], docs[starts]
    reply = []
    for own in asked:
        reply.append(pack(np.concatenate([own, first[np.searchsorted(distinct, own)].view(np.uint64)])))
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "reply": pa.array(reply, pa.binary())})


def join_words(part: TextSlice, kept: np.ndarray) -> pa.Array:
    """Per text of the slice: its kept words, joined by one space."""
    starts, sizes = part.starts[kept], part.ends[kept] - part.starts[kept] + 1
    text = part.word_text()[kept]
    joined = expand(np.append(part.data, 0x20).astype(np.uint8), starts, sizes, np.arange(len(starts)))
    after = np.cumsum(sizes) - 1
    joined[after] = 0x20
    last = np.append(text[1:] != text[:-1], True) if len(text) else np.empty(0, dtype=bool)
    joined = np.delete(joined, after[last])
    length = np.bincount(text, weights=sizes, minlength=part.n_texts).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(length - 1, 0))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), part.n_texts, [None, pa.py_buffer(bounds), pa.py_buffer(joined)])


def _cut(docs: pa.Table, replies: pa.Table) -> pa.Table:
    """Removes the words of windows that an earlier document has."""
    block = _Block(docs)
    known = [unpack(x, "<u8") for x in replies.column("reply").to_pylist()]
    hashes = np.concatenate([x[:len(x) // 2] for x in known] or [np.empty(0, dtype=np.uint64)])
    least = np.concatenate([x[len(x) // 2:] for x in known] or [np.empty(0, dtype=np.uint64)]).view(np.int64)
    order = np.argsort(hashes)
    hashes, least = hashes[order], least[order]
    n_words, n_removed, texts = [], [], []
    for part, words, row in block.slices():
        covered = np.zeros(len(words) + 1, dtype=np.int64)
        every = hash_windows(words, WINDOW)
        if len(hashes) and len(every):
            at = np.minimum(np.searchsorted(hashes, every), len(hashes) - 1)
            own = row[:len(every)]
            earlier = (hashes[at] == every) & (own == row[WINDOW - 1:]) & (least[at] < block.doc_ids[own]) & block.known[own]
            start = np.flatnonzero(earlier)
            np.add.at(covered, start, 1)
            np.subtract.at(covered, start + WINDOW, 1)
        removed = np.cumsum(covered[:-1]) > 0
        total = np.diff(part.word_bounds)
        gone = np.bincount(part.word_text()[removed], minlength=part.n_texts)
        n_words.append(total)
        n_removed.append(gone)
        texts.append(join_words(part, ~removed))
    return pa.table({"doc_id": block.table.column("doc_id"), "n_words": pa.array(np.concatenate(n_words or [np.empty(0, np.int64)])),
                     "n_removed": pa.array(np.concatenate(n_removed or [np.empty(0, np.int64)])),
                     "text": pa.chunked_array(texts, pa.string())})


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every document the words of passages that a document of smaller doc_id has too.

    A word goes if it lies in a run of 13 words that also starts somewhere in a
    document of smaller doc_id; runs are compared in the texts as given. Returns
    `doc_id`, `n_words`, `n_removed` and `text`, the words left, joined by single
    spaces. A null text has no words. Rows without doc_id are returned uncut and
    cut nothing elsewhere; rows of equal doc_id do not cut one another.
    """
    n_blocks, n_buckets = plan_blocks(docs)
    blocks = in_blocks(docs, n_blocks)
    anchors = (blocks.groupBy("block").applyInArrow(_ask_anchors(n_buckets), "bucket long, block long, asked binary")
               .groupBy("bucket").applyInArrow(_answer_anchors, _REPLY))
    windows = (blocks.groupBy("block").cogroup(anchors.groupBy("block"))
               .applyInArrow(_ask_windows(n_buckets), "bucket long, block long, asked binary, least binary")
               .groupBy("bucket").applyInArrow(_answer_windows, _REPLY))
    return (blocks.groupBy("block").cogroup(windows.groupBy("block"))
            .applyInArrow(_cut, "doc_id long, n_words long, n_removed long, text string"))
