"""Blocks of documents: the unit in which operators ask one another about shared text.

A block is the set of documents whose id hashes to its number, so it holds the
same documents whenever it is computed. Tasks that work on blocks first reduce
what they ask to one entry per block; a passage that fills a third of all
documents then costs its shuffle partition one small entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.ipc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20  # text bytes per block on average
LEAST_BUCKETS = 32


def plan_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[int, int]:
    """Number of blocks and of the buckets in which blocks look for shared hashes; both are powers of two.

    Blocks have about block_bytes of text, or less if that leaves shuffle
    partitions idle. Buckets follow the amount of text alone: more of them would
    only cut what a block sends into smaller rows.
    """
    size = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tuple(1 << math.ceil(math.log2(max(size, least))) for least in (max(2, partitions), LEAST_BUCKETS))


def in_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """The documents of docs by `block`, packed: each row holds those of one block from one batch of the input."""
    keyed = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text")
    return keyed.mapInArrow(_pack_documents, "block long, documents binary")


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        block = batch.column("block").to_numpy()
        order = np.argsort(block, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(block[order]) != 0)) if len(order) else order
        packed = []
        for rows in np.split(order, edges[1:]) if len(order) else ():
            sink = pa.BufferOutputStream()
            part = batch.select(["doc_id", "text"]).take(pa.array(rows))
            with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                writer.write_batch(part)
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(block[order[edges]], pa.int64()), pa.array(packed, pa.binary())],
                                         ["block", "documents"])


def open_block(table: pa.Table) -> pa.Table:
    """The documents (`doc_id`, `text`) packed in the rows of a block."""
    parts = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in table.column("documents")]
    none = pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    return pa.concat_tables([none, *(p.cast(none.schema) for p in parts)]).combine_chunks()


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first: sorted and small numbers shrink most."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    n = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, n).T).view(dtype).ravel()
