"""Line deduplication: lines that many documents share stay in one of them.

Every line gets the hash of its key (the line without outer white space, in
lower case). Hashes are put into ranges, with the documents of each hash in
descending order, so that one pass over a range meets the document that keeps a
line first and the lines to drop after it. A very common line fills several
ranges; what each range must know of the others is one row per range border.
Documents get back a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import checkpointed

LEAST_CHARS = 20  # shorter keys, such as headings and list marks, may repeat
LEAST_DOCS = 3

_BLANK = " \t\n\x0b\x0c\r"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per line of docs whose key is long enough: two hashes of the key, and where the line stands."""
    lines = docs.filter("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("line", "value"))
    plain = F.btrim("value", F.lit(_BLANK))
    # lower() alone would also change other capitals than A to Z.
    key = F.when(F.octet_length("plain") == F.length("plain"), F.lower("plain")).otherwise(F.translate("plain", _CAPITALS, _SMALL))
    return (lines.select("doc_id", "version", "line", plain.alias("plain")).filter(F.length("plain") >= least_chars)
            .select("doc_id", "version", "line", key.alias("key"))
            .select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), "doc_id", "version", "line"))


def _border_groups(ordered: DataFrame) -> DataFrame:
    """Documents and the largest doc_id of the keys at the borders of ranges: at most two hashes per range."""
    ends = ordered.groupBy(F.spark_partition_id()).agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    hashes = ends.select(F.explode(F.array("low", "high")).alias("hash")).distinct()
    found = ordered.join(F.broadcast(hashes), "hash", "left_semi").select("hash", "check", "doc_id").distinct()
    return found.groupBy("hash", "check").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))


_ORDER = ["hash", "check", "doc_id", "version", "line", "n_docs", "keeper"]


def _repeats(least_docs: int) -> Callable:
    """Streams over ordered lines and returns those to drop.

    Between batches only the rows of the last key are carried that can still
    matter: one per document if it is known to repeat, else those of two documents.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = [np.empty(0, dtype=np.int64)] * len(_ORDER)
        decided = np.empty(0, dtype=bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [np.concatenate([old, batch.column(c).to_numpy()]) for old, c in zip(carried, _ORDER)]
            decided = np.concatenate([decided, np.zeros(batch.num_rows, dtype=bool)])
            hashes, check, doc, version, line, border_docs, border_keeper = columns
            new_key = np.append(True, (hashes[1:] != hashes[:-1]) | (check[1:] != check[:-1]))
            new_doc = new_key | np.append(True, doc[1:] != doc[:-1])
            first = np.flatnonzero(new_key)
            key = np.cumsum(new_key) - 1
            n_docs = np.add.reduceat(new_doc.astype(np.int64), first)
            at_border = border_docs[first] > 0
            keeper = np.where(at_border, border_keeper[first], doc[first])
            repeats = np.where(at_border, border_docs[first], n_docs) >= least_docs
            drop = repeats[key] & (doc != keeper[key]) & ~decided
            yield pa.RecordBatch.from_arrays([pa.array(x[drop]) for x in (doc, version, line)], ["doc_id", "version", "line"])
            last = slice(first[-1], None)
            stays = new_doc[last] if repeats[-1] else new_doc[last] | (doc[last] != doc[first[-1]])
            if repeats[-1]:
                stays &= np.cumsum(stays) <= least_docs
            carried = [x[last][stays] for x in columns]
            decided = np.full(int(stays.sum()), repeats[-1])

    return stream


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for lines in batch.column("lines"):
            dropped = lines.values.to_numpy()
            keep = np.ones(8 * (dropped.max() // 8 + 1), dtype=bool)
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(packed, pa.binary())],
                                         ["doc_id", "version", "keep"])


def keep_bitmaps(docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Which lines stay, for every document that loses some: `doc_id`, `version` (xxhash64 of its text) and `keep`.

    `keep` is a zlib-compressed bitmap with one bit per line, 1 where the line
    stays, up to the byte of the last line that goes; all lines after it stay.
    """
    ordered = checkpointed(line_keys(docs, least_chars)
                           .repartitionByRange("hash", "check", F.desc("doc_id"))
                           .sortWithinPartitions("hash", "check", F.desc("doc_id"), "line"))
    known = ordered.join(F.broadcast(_border_groups(ordered)), ["hash", "check"], "left").select(
        "hash", F.col("check").cast("long").alias("check"), "doc_id", "version", F.col("line").cast("long").alias("line"),
        F.coalesce("n_docs", F.lit(0)).alias("n_docs"), F.coalesce("keeper", F.lit(0)).alias("keeper"))
    repeats = known.mapInArrow(_repeats(least_docs), "doc_id long, version long, line long")
    return (repeats.groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))
            .mapInArrow(_bitmaps, "doc_id long, version long, keep binary"))


def kept_lines(text: str, keep: bytes) -> tuple[str, int]:
    """The text without the lines that a bitmap leaves out, and how many those are."""
    lines = text.split("\n")
    stays = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8))[:len(lines)]
    left = [line for line, stay in zip(lines, stays.tolist()) if stay] + lines[len(stays):]
    return "\n".join(left), len(lines) - len(left)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, keep = batch.column("text"), batch.column("keep")
        changed = keep.is_valid()
        cut = [kept_lines(t, k) for t, k in zip(text.filter(changed).to_pylist(), keep.filter(changed).to_pylist())]
        n_dropped = np.zeros(batch.num_rows, dtype=np.int64)
        n_dropped[changed.to_numpy(zero_copy_only=False)] = [n for _, n in cut]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pc.cast(pc.add(pc.count_substring(text, "\n"), 1), pa.int64()), pa.array(n_dropped),
             pc.replace_with_mask(text, changed, pa.array([t for t, _ in cut], text.type))],
            ["doc_id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Drop lines found in at least `least_docs` documents from all but the one of largest doc_id.

    Lines are equal if they are after taking white space (space, tab to carriage
    return) off both ends and lower-casing A to Z; those of fewer than
    `least_chars` characters always stay. The document that keeps a line keeps
    all its copies. Returns `doc_id`, `n_lines` (before), `n_dropped` and `text`,
    the other lines joined by newlines, one row per row of docs. A null or empty
    text is one empty line. Rows without doc_id stay whole and count for nothing;
    rows of equal doc_id count as one document.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = keep_bitmaps(rows, least_docs, least_chars)
    return (rows.withColumn("version", F.xxhash64("text")).join(found, ["doc_id", "version"], "left")
            .select("doc_id", "text", "keep").mapInArrow(_apply, "doc_id long, n_lines long, n_dropped long, text string"))
