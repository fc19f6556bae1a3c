"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. The tokens of both are sorted by where they
start; a group of overlapping tokens ends where a token starts no earlier than
all before it have ended. The two tokens that close a group are linked, and the
number of links that a pair of ids has in the whole corpus tells how firmly the
two belong together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.textscan import release_memory, text_buffers
from churnlens.llm.token_files import WordEncoder, expand
from churnlens.session import checkpointed, written_once

ENCODE_BYTES = 2 << 20    # text bytes whose distinct words are looked up at once
ALIGN_BYTES = 1 << 18     # text bytes whose tokens are aligned at once
LINK_BYTES = 4 << 20      # bytes of links (8 each) counted or looked up at once
KNOWN_WORDS = 150_000     # distinct words whose tokens a task remembers
FREQUENT_PAIRS = 1 << 19  # pairs whose counts every task gets (8 bytes and a flag each); others are joined


def byte_level_tokens(model: str) -> list[bytes]:
    """Bytes of every token of a byte-level BPE model, in the order of their ids."""
    from tokenizers import Tokenizer

    # Printable Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    tokenizer = Tokenizer.from_str(model)
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]


def piece_tokens(model: bytes) -> list[bytes]:
    """Bytes of every piece of a sentencepiece model: U+2581 is a space, <0xHH> a single byte."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


class _Vocabulary:
    """Bytes and decimal ids of all tokens, each end to end."""

    def __init__(self, tokens: list[bytes]):
        self.sizes, self.offsets, self.pool = self._packed(tokens)
        self.name_sizes, self.name_offsets, self.names = self._packed([b"%d," % i for i in range(len(tokens))])

    @staticmethod
    def _packed(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        return sizes, np.cumsum(sizes) - sizes, np.frombuffer(b"".join(parts), dtype=np.uint8)

    def spelled_out(self, ids: np.ndarray) -> np.ndarray:
        return expand(self.pool, self.offsets, self.sizes, ids)


def _same_bytes(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, counts: np.ndarray, tokens: _Vocabulary) -> np.ndarray:
    """Per text: whether its token bytes, joined, are the text."""
    ends = np.concatenate([[0], np.cumsum(tokens.sizes[ids])])
    firsts = ends[np.concatenate([[0], np.cumsum(counts)])]
    same = np.diff(firsts) == np.diff(bounds)
    joined = tokens.spelled_out(ids)
    if same.all():
        wrong = np.flatnonzero(joined != data[bounds[0]:bounds[-1]]) + bounds[0]
        same[np.searchsorted(bounds, wrong, side="right") - 1] = False
        return same
    for k in np.flatnonzero(same).tolist():
        same[k] = np.array_equal(joined[firsts[k]:firsts[k + 1]], data[bounds[k]:bounds[k + 1]])
    return same


def group_tokens(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the group of each interval; intervals are given in the order of their starts."""
    reach = np.maximum.accumulate(ends)
    return np.cumsum(np.append(True, starts[1:] >= reach[:-1])[:len(starts)]) - 1


def _slices(column: pa.Array, limit: int) -> Iterator[slice]:
    """Rows whose values have about `limit` bytes together, or one longer value."""
    _, bounds = text_buffers(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield slice(row, stop)
        row = stop


def _align(model_a: str, model_b: bytes, tokens_a: list[bytes], tokens_b: list[bytes]) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder, pieces = WordEncoder(model_a, "<i8"), SentencePieceProcessor(model_proto=model_b)
        vocabulary = (_Vocabulary(tokens_a), _Vocabulary(tokens_b))
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            for known in _slices(text, ENCODE_BYTES):
                spaced = pc.binary_join_element_wise(" ", text[known], "")
                encoded = list(encoder.encode(spaced, KNOWN_WORDS))
                ids_a, n_a = (np.concatenate(x) for x in zip(*encoded))
                first = 0
                for rows in _slices(spaced, ALIGN_BYTES):
                    part = slice(known.start + rows.start, known.start + rows.stop)
                    found = pieces.encode(text[part].to_pylist(), num_threads=1)
                    n_b = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
                    ids_b = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=int(n_b.sum()))
                    own = ids_a[first:first + int(n_a[rows].sum())]
                    columns = _align_texts(spaced[rows], (own, ids_b), (n_a[rows], n_b), vocabulary)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], *columns],
                                                     ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                    first += len(own)
            release_memory()
        del encoder, pieces, vocabulary
        release_memory()

    return align


def _align_texts(texts: pa.Array, ids: tuple, counts: tuple, vocabulary: tuple) -> list[pa.Array]:
    """Token counts, groups and links of each text; none where the tokens do not spell the text."""
    data, bounds = text_buffers(texts)
    usable = np.diff(bounds) > 1
    for own, n, tokens in zip(ids, counts, vocabulary):
        usable &= _same_bytes(data, bounds, own, n, tokens)
    ids = [own[np.repeat(usable, n)] for own, n in zip(ids, counts)]
    counts = [np.where(usable, n, 0) for n in counts]
    ends = [np.cumsum(tokens.sizes[own]) for own, tokens in zip(ids, vocabulary)]
    every, end = np.concatenate(ids), np.concatenate(ends)
    start = end - np.concatenate([tokens.sizes[own] for own, tokens in zip(ids, vocabulary)])
    side = np.repeat([0, 1], [len(own) for own in ids])
    text = np.concatenate([np.repeat(np.arange(len(usable)), n) for n in counts])
    order = np.lexsort((side, start))
    group = np.empty(len(order), dtype=np.int64)
    group[order] = group_tokens(start[order], end[order])

    # Within a group, the tokens of one side follow those of the other, each in the order of the text.
    order = np.argsort(2 * group + side, kind="stable")
    group, side, text, every = group[order], side[order], text[order], every[order]
    new_group = np.append(group[1:] != group[:-1], True)[:len(group)]
    new_side = np.append(side[1:] != side[:-1], True)[:len(group)]
    links = every[np.flatnonzero(~new_group & new_side)] * len(vocabulary[1].sizes) + every[new_group]
    n_groups = np.bincount(text[new_group], minlength=len(usable))

    names, n_a = [tokens.names for tokens in vocabulary], len(vocabulary[0].sizes)
    which = every + n_a * side
    sizes = np.concatenate([tokens.name_sizes for tokens in vocabulary])
    offsets = np.concatenate([vocabulary[0].name_offsets, vocabulary[1].name_offsets + len(names[0])])
    spelled = expand(np.concatenate(names), offsets, sizes, which)
    after = np.cumsum(sizes[which])
    spelled[after[new_side & ~new_group] - 1] = ord("|")
    spelled[after[new_group] - 1] = ord(";")
    length = np.concatenate([[0], np.cumsum(np.bincount(text, weights=sizes[which], minlength=len(usable)).astype(np.int64))])
    raw = spelled.tobytes()
    digests = [hashlib.sha256(raw[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(length[:-1].tolist(), length[1:].tolist())]
    link_bounds = (8 * np.concatenate([[0], np.cumsum(n_groups)])).astype(np.int32)
    return [pa.array(counts[0]), pa.array(counts[1]), pa.array(n_groups), pa.array(n_groups), pa.array(digests, pa.string()),
            pa.Array.from_buffers(pa.binary(), len(usable), [None, pa.py_buffer(link_bounds), pa.py_buffer(links.astype("<i8"))])]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, all their links, and where those of each row begin."""
    for batch in batches:
        for rows in _slices(batch.column("links"), LINK_BYTES):
            part = batch.slice(rows.start, rows.stop - rows.start)
            data, bounds = text_buffers(part.column("links"))
            yield part, data[bounds[0]:bounds[-1]].view("<i8"), (bounds - bounds[0]) // 8
    release_memory()


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, links, _ in _links(batches):
        pairs, n = np.unique(links, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def count_pairs(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """Every linked id pair with its number of links, and whether its second id has no more frequent partner.

    An id has at most as many partners as the other tokenizer has tokens.
    """
    counts = aligned.select("links").mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % n_pieces))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def _score_links(frequent) -> Callable:
    """Adds up the counts of each document's links; pairs that are not among the frequent ones are returned."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = frequent.value
        for part, links, bounds in _links(batches):
            at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
            known = pairs[at] == links if len(pairs) else np.zeros(len(links), dtype=bool)
            sums = [np.concatenate([[0], np.cumsum(np.where(known, x[at] if len(x) else 0, 0))])[bounds] for x in (best, n)]
            rare = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), *(pa.array(np.diff(x)) for x in sums), pa.ListArray.from_arrays(pa.array(rare), pa.array(links[~known]))],
                ["row", "n_best", "count_sum", "rare"])

    return score


def align_tokenizers(docs: DataFrame, model_a: str, model_b: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level BPE model (A) and a sentencepiece model (B) in every whole text.

    model_a and model_b are paths of vocabulary files. A space is put before each
    text, as B does. Per row of docs: `doc_id`, the tokens `n_a` and `n_b`,
    `n_groups` (pieces between bytes at which tokens of both end), `n_links` (one
    per group: the tokens that end it), `n_best` (links whose pair is as frequent
    as any of the same B id), `count_sum` (the corpus-wide links of each link's
    pair, added up) and `groups_sha256`, the digest of `a1,a2|b1;a3|b2` in decimal
    ids. Texts that are null or empty, or that tokens of A or B do not spell byte
    by byte, have no tokens: zeros and an empty digest. Repeated rows and rows
    without doc_id count like any others; other columns are ignored.
    """
    with open(model_a, encoding="utf-8") as file:
        a = file.read()
    with open(model_b, "rb") as file:
        b = file.read()
    spark, tokens_b = docs.sparkSession, piece_tokens(b)
    aligned = written_once(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _align(a, b, byte_level_tokens(a), tokens_b), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")
        .withColumn("row", F.monotonically_increasing_id()), "token-links")
    pairs = checkpointed(count_pairs(aligned, len(tokens_b)))
    top = pairs.orderBy(F.desc("n"), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast(tuple(top.column(c).to_numpy() for c in ("pair", "n", "best")))
    scored = aligned.select("row", "links").mapInArrow(
        _score_links(frequent), "row long, n_best long, count_sum long, rare array<long>")
    rare = (scored.select("row", F.explode("rare").alias("pair")).join(pairs, "pair")
            .select("row", F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum")))
    sums = scored.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
