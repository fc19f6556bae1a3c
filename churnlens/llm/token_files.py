"""Token files: every document's token ids in flat binary files that training code maps into memory.

Documents are written in ascending id order. Each part holds `part-N.ids`, the
ids as unsigned little-endian integers (two bytes where the vocabulary allows,
four otherwise), and `part-N.offsets`, one more 64-bit number than it has
documents: where each begins in the whole collection. Where a part begins is the
sum of the parts before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.pretokens import split_starts
from churnlens.llm.textscan import hash_spans, scan_texts
from churnlens.session import checkpointed

END_ID = 0
NO_ID = -(1 << 63)   # stands for a null doc_id in the files
ENCODE_BYTES = 4 << 20  # text bytes whose distinct words are looked up at once
READ_IDS = 1 << 20   # ids handed on at once when files are read


def local_path(path: str) -> str:
    """The file-system path of a mounted folder given as a path or a file: address."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are mapped into memory, so they need a mounted folder, not {path}")
    return unquote(url.path)


class WordEncoder:
    """Encodes texts with a tokenizers model, each distinct pre-token of a task only once."""

    def __init__(self, model: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.dtype = dtype
        self._clear()

    def _clear(self) -> None:
        self.ids_of: dict[int, np.ndarray] = {}

    def encode(self, column: pa.Array, most_words: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per slice of texts: all their ids, one text after the other, and how many each has."""
        for part in scan_texts(column, ENCODE_BYTES):
            if len(self.ids_of) > most_words:  # bounds memory; forgotten words are encoded again
                self._clear()
            starts = split_starts(part.data, part.bounds)
            ends = np.append(starts[1:], len(part.data))[:len(starts)]
            words, first, which = np.unique(hash_spans(part.data, starts, ends), return_index=True, return_inverse=True)
            keys = words.tolist()
            rows = list(map(self.ids_of.get, keys))
            new = [i for i, row in enumerate(rows) if row is None]
            raw = part.data.tobytes()
            texts = [raw[starts[first[i]]:ends[first[i]]].decode() for i in new]
            for i, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                rows[i] = self.ids_of[keys[i]] = np.array(found.ids, dtype=self.dtype)
            sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
            pool = np.concatenate(rows) if rows else np.empty(0, dtype=self.dtype)
            yield expand(pool, np.cumsum(sizes) - sizes, sizes, which), np.add.reduceat(
                np.append(sizes[which], 0), np.searchsorted(starts, part.bounds[:-1])) * (np.diff(part.bounds) > 0)


def expand(pool: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """pool[offsets[k]:offsets[k] + sizes[k]] for each k of `which`, one after the other."""
    counts = sizes[which]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.arange(total) + np.repeat(offsets[which] - ends + counts, counts)]


def _write_ids(folder: str, model: str, dtype: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # Each attempt of a task writes its own file; the index names the files of the attempts that counted.
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        encoder = WordEncoder(model, dtype)
        position = 0
        with open(f"{folder}/{name}.ids", "wb") as file:
            for batch in batches:
                sizes = [np.empty(0, dtype=np.int64)]
                for ids, counts in encoder.encode(batch.column(1)):
                    np.insert(ids, np.cumsum(counts), end_id).astype(dtype, copy=False).tofile(file)
                    sizes.append(counts + 1)
                n_tokens = np.concatenate(sizes)
                starts = position + np.cumsum(n_tokens) - n_tokens
                position += int(n_tokens.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(n_tokens), part)),
                     pa.array([name] * len(n_tokens), pa.string()), pa.array(starts), pa.array(n_tokens)],
                    ["doc_id", "part", "file", "start", "n_tokens"])

    return write


def _write_offsets(folder: str) -> Callable:
    """Writes the 64-bit offsets and document ids of each ids file; one row per file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from contextlib import ExitStack

        names, n_docs, ends = [], [], []
        with ExitStack() as stack:
            for batch in batches:
                if not batch.num_rows:
                    continue
                name, base = batch.column("file")[0].as_py(), batch.column("base").to_numpy()
                starts, sizes = batch.column("start").to_numpy() + base, batch.column("n_tokens").to_numpy()
                if name not in names[-1:]:
                    stack.pop_all().close()
                    token = uuid.uuid4().hex[:8]
                    offsets = stack.enter_context(open(f"{folder}/{name}-{token}.offsets", "wb"))
                    doc_ids = stack.enter_context(open(f"{folder}/{name}-{token}.docs", "wb"))
                    starts[:1].astype("<i8").tofile(offsets)
                    names.append(name)
                    n_docs.append([f"{name}-{token}", 0])
                    ends.append(0)
                (starts + sizes).astype("<i8").tofile(offsets)
                pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy().astype("<i8").tofile(doc_ids)
                n_docs[-1][1] += batch.num_rows
                ends[-1] = int(starts[-1] + sizes[-1])
        if names:
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array([n[0] for n in n_docs]), pa.array([n[1] for n in n_docs]), pa.array(ends)],
                ["ids_file", "index_file", "n_docs", "end"])

    return write


def write_token_files(docs: DataFrame, folder: str, model_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text of docs (`doc_id`, `text`) into token files and return the list of files.

    `folder` is a new or empty folder on a file system that all executors mount.
    A null or empty text has only the end id. Rows of equal doc_id stand side by
    side; a null doc_id comes first. The list has one row per part: `ids_file`,
    `index_file` (its offsets and document ids), `n_docs`, `end` (ids up to its
    end) and `width` (bytes per id). Files of tasks that were repeated are not in it.
    """
    from tokenizers import Tokenizer

    with open(model_path, encoding="utf-8") as file:
        model = file.read()
    dtype = "<u2" if Tokenizer.from_str(model).get_vocab_size() <= 1 << 16 else "<u4"
    target = local_path(folder)
    os.makedirs(target, exist_ok=True)
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    ordered = keyed.repartitionByRange(n_parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    index = checkpointed(ordered.mapInArrow(_write_ids(target, model, dtype, end_id),
                                            "doc_id long, part long, file string, start long, n_tokens long"))
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per part
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    files = index.join(F.broadcast(bases), "part").select("doc_id", "file", "base", "start", "n_tokens")
    return checkpointed(files.mapInArrow(_write_offsets(target), "ids_file string, index_file string, n_docs long, end long")
                        .withColumn("width", F.lit(int(dtype[-1]))))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Map the listed token files into memory and return every document.

    Columns: `doc_id`, `start` (ids of all documents before it), `n_tokens` and
    `ids` (its ids as unsigned 32-bit little-endian integers).
    """
    target = local_path(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.memmap(f"{target}/{row['index_file']}.offsets", dtype="<i8", mode="r")
                doc_ids = np.memmap(f"{target}/{row['index_file']}.docs", dtype="<i8", mode="r")
                ids = np.memmap(f"{target}/{row['ids_file']}.ids", dtype=f"<u{row['width']}", mode="r")
                first = 0
                while first < len(doc_ids):
                    last = int(np.searchsorted(offsets, offsets[first] + READ_IDS, side="right")) - 1
                    last = min(max(last, first + 1), len(doc_ids))
                    spans = np.asarray(offsets[first:last + 1])
                    data = ids[spans[0] - offsets[0]:spans[-1] - offsets[0]].astype("<u4")
                    found = pa.Array.from_buffers(pa.binary(), last - first, [
                        None, pa.py_buffer((4 * (spans - spans[0])).astype(np.int32)), pa.py_buffer(data)])
                    own = np.asarray(doc_ids[first:last])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(spans[:-1]), pa.array(np.diff(spans)), found],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    return (files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ids_file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
