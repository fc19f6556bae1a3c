"""Phrase mining: neighbouring words that occur together more often than their parts would lead one to expect.

Phrases are counted level by level. The symbols of a level (first words, then
frequent pairs) are numbered by frequency; pairs of neighbouring symbols fall
into square tiles of numbers. Tiles that fill up are counted by direct address
in dense arrays, all others as sorted coordinates. Frequent pairs are the
symbols of the next level: two that overlap in a word make a phrase of three.

Words and phrases travel as 64-bit hashes that include the language; a pair
also carries the hashes of both its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.textscan import bytes_except, hash_spans, mix, release_memory, scan_texts
from churnlens.llm.token_files import expand
from churnlens.session import checkpointed

LEAST_COUNT = 10
CONTAINED_PERCENT = 50  # a phrase goes if a longer one makes up this share of its occurrences
TOP = 2000

RANKING_GROUPS = 16
SLICE_BYTES = 4 << 20   # text bytes whose words and pairs are counted at once
RANKED = 2048           # the most frequent symbols, which get numbers; 4 x 4 tiles
TILE = 512
FILTER_BITS = 27        # the filter of frequent symbols has 2^27 bits (16 MB), whatever their number

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD_BYTES = bytes_except(b" \t" + _BREAKS)
_IS_BREAK = ~bytes_except(_BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per slice of texts: lower-cased bytes, word starts, ends, languages and hashes, and which words follow the one before."""
    langs = batch.column("lang").dictionary_encode()
    names = langs.dictionary.to_pylist()
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], dtype=np.uint64)
    for part in scan_texts(batch.column("text"), SLICE_BYTES, _WORD_BYTES):
        data, text = _LOWER[part.data], part.word_text()
        lang = langs.indices.to_numpy()[part.first + text]
        hashes = mix(hash_spans(data, part.starts, part.ends) ^ seeds[lang])
        breaks = np.cumsum(_IS_BREAK[data])[part.starts]
        follows = np.append(False, (text[1:] == text[:-1]) & (breaks[1:] == breaks[:-1]))[:len(text)]
        yield data, part.starts, part.ends, lang, names, hashes, follows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice with their counts, and a row without word for the total of each language."""
    for batch in batches:
        for data, starts, ends, lang, names, hashes, _ in _words(batch):
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            sizes = ends[first] - starts[first]
            pool = expand(data, starts[first], sizes, np.arange(len(first)))
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            words = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(pool)])
            total = np.bincount(lang, minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([found.view(np.int64), np.zeros(len(names), dtype=np.int64)])),
                 pa.array(names, pa.string()).take(pa.array(np.concatenate([lang[first], np.arange(len(names))]))),
                 pa.concat_arrays([words, pa.nulls(len(names), pa.string())]), pa.array(np.concatenate([n, total]))],
                ["id", "lang", "word", "n"])
    release_memory()


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each pair of neighbouring symbols."""
    return mix(mix(left) + right)


class _Frequent:
    """The symbols worth pairing: a filter that never misses one, and the numbers of the most frequent."""

    def __init__(self, symbols: DataFrame):
        bit = F.shiftrightunsigned("id", 64 - FILTER_BITS) + 1  # the bitmap functions count from 1
        buckets = (symbols.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
        self.bits = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
        for row in buckets:  # at most 2^12 rows of 4 kB
            self.bits[(row.bucket - 1) * len(row.bits):row.bucket * len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
        top = symbols.orderBy(F.desc("n"), "id").limit(RANKED).select("id").collect()
        self.ids = np.array([r.id for r in top], dtype=np.int64).view(np.uint64)

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        bit = ids >> np.uint64(64 - FILTER_BITS)
        return self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


class _Tiles:
    """Counts of pairs of numbered symbols, in dense tiles once a tile has filled up."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.order = np.argsort(ids)
        self.dense: dict[int, np.ndarray] = {}

    def numbers(self, symbols: np.ndarray) -> np.ndarray:
        """The rank of each symbol, or -1."""
        if not len(self.ids):
            return np.full(len(symbols), -1)
        at = self.order[np.minimum(np.searchsorted(self.ids, symbols, sorter=self.order), len(self.ids) - 1)]
        return np.where(self.ids[at] == symbols, at, -1)

    def add(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the pairs that fall into dense tiles; returns which are still to be counted."""
        i, j = self.numbers(left), self.numbers(right)
        tile = np.where((i >= 0) & (j >= 0), i // TILE * (RANKED // TILE) + j // TILE, -1)
        cell = i % TILE * TILE + j % TILE
        for t in np.unique(tile[tile >= 0]).tolist():
            own = cell[tile == t]
            if t in self.dense or len(own) >= TILE * TILE // 16:
                self.dense[t] = self.dense.get(t, 0) + np.bincount(own, minlength=TILE * TILE)
                tile[tile == t] = -2
        return tile != -2

    def counts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for t, cells in self.dense.items():
            found = np.flatnonzero(cells)
            i, j = t // (RANKED // TILE) * TILE + found // TILE, t % (RANKED // TILE) * TILE + found % TILE
            yield self.ids[i], self.ids[j], cells[found]


def _rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (left, right, n)], ["left", "right", "n"])


def _name_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the ids by which pairs are symbols of the next level."""
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield pa.RecordBatch.from_arrays([pa.array(pair_ids(left, right).view(np.int64)), *batch.columns], ["id", "left", "right", "n"])


def _count_neighbours(levels: list) -> Callable:
    """Counts neighbouring symbols of the last of the given levels: words first, then pairs of symbols of the level before."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [level.value for level in levels]
        tiles = _Tiles(frequent[-1].ids)
        for batch in batches:
            for *_, symbols, follows in _words(batch):
                at = np.flatnonzero(frequent[0].may_hold(symbols))  # the word with which each symbol begins
                symbols = symbols[at]
                for longer in [*frequent[1:], None]:
                    joined = np.flatnonzero((at[1:] == at[:-1] + 1) & follows[at[1:]])
                    left, right, at = symbols[joined], symbols[joined + 1], at[joined]
                    if longer:
                        symbols = pair_ids(left, right)
                        held = longer.may_hold(symbols)
                        symbols, at = symbols[held], at[held]
                rest = tiles.add(left, right)
                left, right = left[rest], right[rest]
                _, first, n = np.unique(pair_ids(left, right), return_index=True, return_counts=True)
                yield _rows(left[first], right[first], n)
        for found in tiles.counts():
            yield _rows(*found)
        release_memory()

    return count


def _score(whole: str, first: str, rest: str) -> F.Column:
    """floor(1,000,000 x whole^2 / (first x rest)) in exact decimals."""
    a, left, right = (f"cast({c} as decimal(16,0))" for c in (whole, first, rest))
    return F.expr(f"{a} * {a} * cast(1000000 as decimal(7,0)) div ({left} * {right})")


def mine_phrases(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT) -> DataFrame:
    """The `top` phrases of two or three words that stick together most, per language.

    Texts are lower-cased (A to Z) and cut at `. , ; : ! ?` and line ends; words
    are separated by spaces and tabs, and phrases stay within a piece. Returned
    are `lang`, `rank`, `phrase`, its count `a`, the counts `l` and `r` of the two
    parts into which it falls most easily, all words of the language `n`, and the
    `score` a^2 / (l x r) in millionths. Only phrases that occur `least_count`
    times count, and none of which a longer phrase makes up half the occurrences.
    Ties go by count, then by the phrase's bytes. A null lang is `und`; null and
    empty texts have no words; repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = checkpointed(texts.mapInArrow(_count_words, "id long, lang string, word string, n long")
                           .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))
    words = counted.filter("word is not null")

    levels, counts = [], [words]
    for _ in range(2):
        levels.append(spark.sparkContext.broadcast(_Frequent(counts[-1])))
        counts.append(checkpointed(
            texts.mapInArrow(_count_neighbours(levels), "left long, right long, n long")
            .groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)
            .mapInArrow(_name_pairs, "id long, left long, right long, n long")))
    pairs, triples = counts[1:]

    first, last = words.select(F.col("id").alias("left"), "lang", F.col("n").alias("l")), words.select(F.col("id").alias("right"), F.col("n").alias("r"))
    pairs = checkpointed(pairs.join(first, "left").join(last, "right"))
    begin = pairs.select(F.col("id").alias("left"), "lang", F.col("left").alias("w1"), F.col("right").alias("w2"),
                         F.col("l").alias("l1"), F.col("n").alias("l2"))
    end = pairs.select(F.col("id").alias("right"), F.col("right").alias("w3"), F.col("n").alias("r1"), F.col("r").alias("r2"))
    early = F.col("s1") <= F.col("s2")
    three = (triples.join(begin, "left").join(end, "right")
             .withColumns({"s1": _score("n", "l1", "r1"), "s2": _score("n", "l2", "r2")})
             .select("lang", "w1", "w2", "w3", F.col("n").alias("a"), F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                     F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score")))
    longer = (triples.select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("longest")))
    two = (pairs.join(longer, "id", "left").filter(F.coalesce(100 * F.col("longest") < CONTAINED_PERCENT * F.col("n"), F.lit(True)))
           .select("lang", F.col("left").alias("w1"), F.col("right").alias("w2"), F.lit(None).cast("long").alias("w3"),
                   F.col("n").alias("a"), "l", "r", _score("n", "l", "r").alias("score")))

    # The best of each of a fixed number of groups hold the best of all, so a language's last task reads a bounded number.
    best = two.unionByName(three).withColumn("group", F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(RANKING_GROUPS)))
    for groups in (["lang", "group"], ["lang"]):
        by_score = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"))
        best = best.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top)
    for column in ("w1", "w2", "w3"):
        best = best.join(words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_text")), column, "left")
    phrase = F.concat_ws(" ", "w1_text", "w2_text", "w3_text")
    totals = counted.filter("word is null").select("lang", F.col("n").alias("total"))
    return (best.withColumn("phrase", phrase)
            .withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
            .filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
