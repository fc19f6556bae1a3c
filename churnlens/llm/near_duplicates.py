"""Near-duplicate documents: a set-similarity join over five-word shingles by chosen paths.

Every text is reduced to a sketch of minimum hashes. A run sends each text down
random paths: at a node it picks a few places of its sketch and goes on to the
child named by the value there, so similar texts keep meeting and others part.
Small nodes are compared pairwise by sketch; large ones are split again. Runs are
repeated until a pair at the similarity threshold has met with the target
probability. Texts that met and look alike form clusters, within which every pair
is compared exactly, in blocks; no list of pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_groups
from churnlens.llm.textscan import mix, release_memory, scan_texts
from churnlens.session import checkpointed

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995        # chance that a pair exactly at the threshold meets in some run
PLACES = 64           # minimum hashes per sketch
DEPTH = 3             # choices on a path before its node is looked at
MOST_DEPTH = 8        # texts that still share a node then are alike in all their choices
NODE_TEXTS = 64       # a node of more texts is split again
SKETCH_MARGIN = 0.17  # three standard errors of a sketch's estimate of the similarity
BLOCK_TEXTS = 256     # texts of a cluster compared at once

_FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(part) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes with the number of their text; fewer than five words are one shingle."""
    words = part.word_hashes()
    first, found = part.windows(words, SHINGLE)
    text = part.word_text()[first]
    n_words = np.diff(part.word_bounds)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    whole = [mix(words[part.word_bounds[k]:part.word_bounds[k + 1]] * _FACTORS[:n_words[k]]).sum(dtype=np.uint64) for k in short]
    if not len(short):
        return text, found
    text, found = np.concatenate([text, short]), np.concatenate([found, mix(np.array(whole, dtype=np.uint64))])
    order = np.argsort(text, kind="stable")
    return text[order], found[order]


def _text_keys(text: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text with shingles: its number, where its shingles begin, and a key that equal texts share."""
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.empty(0, dtype=np.int64)
    keys = np.add.reduceat(mix(shingles), starts) if len(starts) else np.empty(0, dtype=np.uint64)
    return text[starts], starts, mix(keys).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in scan_texts(batch.column(1)):
            text, shingles = _shingles(part)
            rows, starts, keys = _text_keys(text, shingles)
            sketch = np.empty((len(rows), PLACES), dtype=np.uint32)
            for i in range(PLACES if len(rows) else 0):
                sketch[:, i] = np.minimum.reduceat(shingles * _FACTORS[i], starts) >> np.uint64(32)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * PLACES), len(rows), [None, pa.py_buffer(sketch)])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + part.first)), pa.array(keys), packed.cast(pa.binary())],
                                             ["doc_id", "text_key", "sketch"])


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, PLACES)


def _step(row: np.ndarray, node: np.ndarray, sketch: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of nodes: each place is chosen so often that a pair at the threshold keeps one child on average."""
    limit = np.uint64(int((1 << 64) / (PLACES * similarity)))
    rows, children = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
    for i in range(PLACES):
        chosen = np.flatnonzero(mix(node ^ _FACTORS[i]) < limit)
        rows.append(row[chosen])
        children.append(mix(node[chosen] * _FACTORS[i] + sketch[row[chosen], i]))
    return np.concatenate(rows), np.concatenate(children)


def runs_needed(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has shared a node at this depth with probability `recall`."""
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _walk(runs: int, depth: int, similarity: float):
    """Rows (text_key, node): where each text is after `depth` choices, in every run or from its present node."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = _sketch_matrix(batch.column("sketch"))
            row = np.tile(np.arange(len(sketch)), runs)
            if "node" in batch.schema.names:
                node = batch.column("node").to_numpy().view(np.uint64)
            else:
                node = np.repeat(mix(np.arange(runs, dtype=np.uint64)), len(sketch))
            for _ in range(depth):
                row, node = _step(row, node, sketch, similarity)
            yield pa.RecordBatch.from_arrays([batch.column("text_key").take(pa.array(row)), pa.array(node.view(np.int64))],
                                             ["text_key", "node"])
        release_memory()

    return walk


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number linked to each of n items, directly or through others."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _meet(least_equal: int):
    """Links texts of a node whose sketches look alike. Rows arrive sorted by node; a node may span batches."""

    def link(node: np.ndarray, key: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
        a, b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for apart in range(1, NODE_TEXTS + 1):
            first = np.flatnonzero(node[apart:] == node[:-apart]) if apart < len(node) else a[0]
            if not len(first):
                break
            for part in np.array_split(first, len(first) // 20_000 + 1):
                alike = (sketch[part] == sketch[part + apart]).sum(axis=1) >= least_equal
                a.append(part[alike])
                b.append(part[alike] + apart)
        root = _local_roots(len(node), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(root != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(key[linked]), pa.array(key[root[linked]])], ["a", "b"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column("node").to_numpy(), batch.column("text_key").to_numpy(), _sketch_matrix(batch.column("sketch"))]
            if held:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            held = [x[cut:] for x in rows]
            yield link(*(x[:cut] for x in rows))
        if held:
            yield link(*held)
        release_memory()

    return meet


def _clusters(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Groups of texts that met and look alike: `text_key`, `cluster`."""
    links = None
    least_equal = math.ceil(PLACES * (similarity - SKETCH_MARGIN))
    walked = texts.select("text_key", "sketch").mapInArrow(_walk(runs_needed(recall), DEPTH, similarity), "text_key long, node long")
    depth = DEPTH
    while True:
        places = checkpointed(walked.distinct())
        sizes = places.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("text_key").alias("least")).filter("n > 1")
        shared = checkpointed(places.join(sizes, "node"))
        small = (shared.filter(F.col("n") <= NODE_TEXTS).select("text_key", "node").join(texts.select("text_key", "sketch"), "text_key")
                 .repartition("node").sortWithinPartitions("node").mapInArrow(_meet(least_equal), "a long, b long"))
        links = small if links is None else links.unionAll(small)
        large = shared.filter(F.col("n") > NODE_TEXTS)
        if large.isEmpty():
            break
        if depth >= MOST_DEPTH:
            links = links.unionAll(large.select(F.col("text_key").alias("a"), F.col("least").alias("b")))
            break
        walked = (large.select("text_key", "node").join(texts.select("text_key", "sketch"), "text_key")
                  .mapInArrow(_walk(1, 1, similarity), "text_key long, node long"))
        depth += 1
    return connected_groups(links).select(F.col("node").alias("text_key"), F.col("root").alias("cluster"))


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, for rows whose text has the key they name."""
    for batch in batches:
        wanted = batch.column("text_key").to_numpy()
        for part in scan_texts(batch.column("text")):
            text, shingles = _shingles(part)
            rows, starts, keys = _text_keys(text, shingles)
            same = keys == wanted[rows + part.first]
            sets = [np.unique(x).tobytes() for x, ok in zip(np.split(shingles, starts[1:]), same) if ok]
            picked = batch.take(pa.array(rows[same] + part.first))
            names = [n for n in picked.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(picked.column(n) for n in names), pa.array(sets, pa.binary())], [*names, "shingles"])


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets have in common."""
    sizes = list(map(len, sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[token] > 1
    order = np.argsort(token[several], kind="stable")
    owner, token = owner[several][order], token[several][order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    if len(token):
        number = np.cumsum(np.append(0, token[1:] != token[:-1]))
        for low in range(0, int(number[-1]) + 1, 4096):
            span = slice(*np.searchsorted(number, [low, low + 4096]))
            has = np.zeros((len(sets), 4096), dtype=np.float32)
            has[owner[span], number[span] - low] = 1
            shared += has @ has.T
    return shared


def _compare(similarity: float):
    """Exact links within a cluster, or between two blocks of a large one: (text, smallest linked text, documents linked)."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("cluster", "i", "j", "text_key")])
        cluster, i, j, key = (table.column(c).to_numpy() for c in ("cluster", "i", "j", "text_key"))
        repeated = np.append(False, (cluster[1:] == cluster[:-1]) & (i[1:] == i[:-1]) & (j[1:] == j[:-1]) & (key[1:] == key[:-1]))
        table = table.filter(pa.array(~repeated))
        cluster, i, j = (table.column(c).to_numpy() for c in ("cluster", "i", "j"))
        key, copies, block = (table.column(c).to_numpy() for c in ("text_key", "copies", "block"))
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        edge = np.flatnonzero((cluster[1:] != cluster[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])) + 1
        found = []
        for low, high in zip([0, *edge], [*edge, len(sets)]):
            own = sets[low:high]
            size = np.array(list(map(len, own)), dtype=np.float32)
            shared = _shared_counts(own)
            linked = shared >= np.float32(similarity) * (size[:, None] + size - shared) - 1e-3
            if i[low] != j[low]:
                linked &= block[low:high, None] != block[None, low:high]
            np.fill_diagonal(linked, False)
            root = _local_roots(high - low, *np.nonzero(linked))
            found.append((key[low:high], key[low:high][root], linked @ copies[low:high]))
        a, b, n = map(np.concatenate, zip(*found))
        del sets, found
        release_memory()
        return pa.table({"a": a, "b": b, "n_links": n})

    return compare


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least `similarity`.

    Returns one row per row of docs: `doc_id`; `group_id`, the smallest doc_id
    that links lead to (its own if none); `n_links`, how many other documents are
    that similar to it; `n_copies`, how many documents have the same shingles,
    itself included. A text of fewer than five words is one shingle. Null and
    empty texts are linked to nothing. Rows without doc_id get no group.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = checkpointed(own.filter("doc_id is not null").mapInArrow(_sketches, "doc_id long, text_key long, sketch binary"))
    texts = checkpointed(sketched.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.min("sketch").alias("sketch")))
    clusters = checkpointed(_clusters(texts, similarity, recall))

    # Clusters of more than BLOCK_TEXTS texts are compared block by block, each two blocks in a place of their own.
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks"))
    n_bins = max(1, clusters.count() // BLOCK_TEXTS)
    members = (texts.drop("sketch").join(clusters, "text_key").join(sizes, "cluster")
               .withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks")))
    sets = own.join(members, "doc_id").mapInArrow(
        _shingle_sets, "doc_id long, cluster long, text_key long, copies long, blocks long, block long, shingles binary")
    met = sets.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = met.select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                        "text_key", "copies", "block", "shingles").withColumn(
        "bin", F.when((F.col("i") == 0) & (F.col("j") == 0), F.pmod(F.xxhash64("cluster"), F.lit(n_bins)))
        .otherwise(F.xxhash64("cluster", "i", "j")))
    links = checkpointed(placed.groupBy("bin").applyInArrow(_compare(similarity), "a long, b long, n_links long"))

    roots = connected_groups(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("text_key")).agg(F.sum("n_links").alias("n_links"))
    about = (texts.drop("sketch").join(counts, "text_key", "left").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
             .withColumn("root", F.coalesce("root", "text_key")))
    first = about.groupBy("root").agg(F.min("doc_id").alias("group_id"))
    named = about.join(first, "root").select(
        "text_key", "group_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n_copies"))
    found = sketched.select("doc_id", "text_key").join(named, "text_key").drop("text_key")
    alone = docs.select("doc_id").join(sketched.select("doc_id").distinct(), "doc_id", "left_anti").select(
        F.col("doc_id").cast("long"), F.col("doc_id").cast("long").alias("group_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(1).cast("long").alias("n_copies"))
    return found.unionAll(alone)
