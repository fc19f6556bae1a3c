"""Benchmark decontamination: find training passages that hold the items of a benchmark.

The items form a BM25 index: per term, its weight in each item, as a share of the
item's score against itself, and the highest such weight in each block of items.
Every passage of every document is a query. The highest weights of its terms bound
its score for a whole block, so only blocks that could reach the threshold are
scored item by item (block-max WAND). An item then counts as leaked if the passage
also holds enough of the word triples of both its question and its answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.textscan import TextSlice, hash_spans, scan_texts

LEAST_SCORE = 0.6      # of the item's BM25 score against itself
LEAST_OVERLAP = 0.6    # of the word triples of the question, and of the answer
LEAST_ANSWER = 5       # words an answer is compared by, at least
BLOCK_ITEMS = 8
INDEX_ITEMS = 20_000   # items in memory at once; a larger benchmark is searched in parts
K1, B = 1.2, 0.75

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
RESULT = "item_id long, score double, question_overlap double, answer_overlap double, first_word long, last_word long"


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item given as one text: its last sentence or line is the answer.

    An item of one sentence is cut after three quarters of its words.
    """
    parts = re.split(r"(?<=[.?!:])\s+|\n+", text.strip())
    if len(parts) > 1:
        answer = parts[-1]
        return text.strip()[:-len(answer)].strip(), answer
    words = text.split()
    cut = max(1, 3 * len(words) // 4)
    return " ".join(words[:cut]), " ".join(words[cut:])


def _hashes(part: TextSlice) -> np.ndarray:
    """Word hashes without regard to the case of ASCII letters."""
    return hash_spans(_LOWER[part.data], part.starts, part.ends)


def _words(text: str) -> np.ndarray:
    return np.concatenate([_hashes(part) for part in scan_texts(pa.array([text]))] or [np.empty(0, np.uint64)])


def _triples(words: list[int]) -> set[tuple]:
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def _parts(question: list[int], answer: list[int]) -> tuple[set[tuple], set[tuple]]:
    """Word triples of both; a short answer takes in the words before it, so that it can be told apart."""
    return _triples(question), _triples(question[min(0, len(answer) - LEAST_ANSWER) or len(question):] + answer)


@dataclass
class ItemStatistics:
    """What BM25 weights depend on, over all items of a benchmark, however many are in memory at once."""

    items: int = 0
    words: int = 0
    longest: int = 0  # words of the longest item
    found: Counter = field(default_factory=Counter)  # items that hold each term

    def add(self, rows: list[tuple[int, str, str]]) -> ItemStatistics:
        """Count items given as (id, question, answer); those without words are left out."""
        for _, question, answer in _item_words(rows):
            words = question + answer
            self.items += 1
            self.words += len(words)
            self.longest = max(self.longest, len(words))
            self.found.update(set(words))
        return self


def _item_words(rows: list[tuple[int, str, str]]) -> list[tuple[int, list[int], list[int]]]:
    texts = [(i, _words(q).tolist(), _words(a).tolist()) for i, q, a in rows]
    return sorted(((i, q, a) for i, q, a in texts if q or a), key=lambda x: (len(x[1]) + len(x[2]), x[0]))


@dataclass
class ItemIndex:
    """Inverted index of items: postings by term, with the highest weight per block of items."""

    items: list[tuple[int, set, set]]  # id, word triples of the question and of the answer
    terms: np.ndarray       # sorted hashes
    highest: np.ndarray     # per term and block of items
    postings: list[list[tuple[int, float]]]  # per term: item, weight
    longest: int            # words of the longest item


def build_index(rows: list[tuple[int, str, str]], statistics: ItemStatistics | None = None) -> ItemIndex | None:
    """Index items given as (id, question, answer), by the statistics of all items if these are a part of them."""
    texts = _item_words(rows)
    if not texts:
        return None
    statistics = statistics or ItemStatistics().add(rows)
    found, mean = statistics.found, statistics.words / statistics.items
    counts = [Counter(q + a) for _, q, a in texts]
    terms = np.array(sorted({t for c in counts for t in c}), dtype=np.uint64)
    place = {t: k for k, t in enumerate(terms.tolist())}
    highest = np.zeros((len(terms), math.ceil(len(texts) / BLOCK_ITEMS)), dtype=np.float32)
    postings: list[list[tuple[int, float]]] = [[] for _ in terms]
    for item, count in enumerate(counts):
        norm = K1 * (1 - B + B * count.total() / mean)
        weight = {t: math.log(1 + (statistics.items - found[t] + 0.5) / (found[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                  for t, n in count.items()}
        own = sum(weight.values())
        for t, w in weight.items():
            postings[place[t]].append((item, w / own))
            highest[place[t], item // BLOCK_ITEMS] = max(highest[place[t], item // BLOCK_ITEMS], w / own)
    return ItemIndex([(i, *_parts(q, a)) for i, q, a in texts], terms, highest, postings, statistics.longest)


class _Lookup:
    """Finds the number of a term by its hash through a table of its low bits."""

    def __init__(self, terms: np.ndarray):
        bits = max(12, 4 + len(terms).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.maybe = np.zeros(1 << bits, dtype=bool)
        self.maybe[terms & self.mask] = True
        self.terms = terms

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are terms, and their numbers."""
        at = np.flatnonzero(self.maybe[hashes & self.mask])
        number = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        known = self.terms[number] == hashes[at]
        return at[known], number[known]


def _search(part: TextSlice, index: ItemIndex, lookup: _Lookup, least_score: float, least_overlap: float) -> Iterator[tuple]:
    """The leaked items of a slice: text, item and how well its best passage matches.

    Passages are two strides long and begin every stride, so each run of words as
    long as the longest item lies within one.
    """
    hashes = _hashes(part)
    stride = index.longest
    in_text = np.arange(len(hashes)) - np.repeat(part.word_bounds[:-1], np.diff(part.word_bounds))
    text = part.word_text()
    starts = np.flatnonzero(in_text % stride == 0)
    if not len(starts):
        return
    at, number = lookup(hashes)
    stretch = np.searchsorted(starts, at, side="right") - 1
    # A term counts once per stretch: repeated ones would only loosen the bound.
    once = np.unique(stretch * np.int64(len(index.terms)) + number)
    stretch, number = once // len(index.terms), once % len(index.terms)
    bounds = np.zeros((len(starts) + 1, index.highest.shape[1]), dtype=np.float32)
    edges = np.searchsorted(stretch, np.arange(len(starts) + 1))
    filled = np.flatnonzero(np.diff(edges))
    if len(filled):
        bounds[filled] = np.add.reduceat(index.highest[number], edges[filled], axis=0)
    same = np.append(text[starts[1:]] == text[starts[:-1]], False)
    passages = bounds[:-1] + bounds[1:] * same[:, None]
    best: dict[tuple[int, int], tuple] = {}
    for passage in np.flatnonzero((passages >= least_score).any(axis=1)):
        blocks = set(np.flatnonzero(passages[passage] >= least_score).tolist())
        first = int(starts[passage])
        last = min(first + 2 * stride, int(part.word_bounds[text[first] + 1]))
        scores: dict[int, float] = {}
        for term in set(number[edges[passage]:edges[passage + 1 + same[passage]]].tolist()):
            for item, weight in index.postings[term]:
                if item // BLOCK_ITEMS in blocks:
                    scores[item] = scores.get(item, 0.0) + weight
        reached = [item for item, score in scores.items() if score >= least_score]
        if not reached:
            continue
        triples = _triples(hashes[first:last].tolist())
        for item in reached:
            item_id, question, answer = index.items[item]
            held = [len(x & triples) / len(x) if x else 1.0 for x in (question, answer)]
            if min(held) >= least_overlap:
                key = (int(text[first]), item_id)
                row = (scores[item], *held, int(in_text[first]), int(in_text[first]) + last - first)
                best[key] = max(best.get(key, row), row)
    for (row, item_id), found in best.items():
        yield part.first + row, item_id, *found


def _find(index: ItemIndex, least_score: float, least_overlap: float) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(index.terms)
        names = ["doc_id", *(c.split()[0] for c in RESULT.split(", "))]
        for batch in batches:
            rows = [r for part in scan_texts(batch.column(1)) for r in _search(part, index, lookup, least_score, least_overlap)]
            if rows:
                docs, *others = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(docs)), *map(pa.array, others)], names)

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE,
               least_overlap: float = LEAST_OVERLAP, index_items: int = INDEX_ITEMS) -> DataFrame:
    """Every (document, benchmark item) pair where a passage of the document holds the item.

    benchmark has `item_id` and either `question` and `answer` or one `text`.
    Returns `doc_id`, `item_id`, `score`, both overlaps and the words of the best
    passage. Null and empty texts match nothing; repeated rows of docs give
    repeated results.
    """
    if "question" in benchmark.columns:
        items = benchmark.select("item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit("")))
    else:
        items = benchmark.select("item_id", F.coalesce("text", F.lit("")), F.lit(None).cast("string"))
    items = items.toDF("item_id", "question", "answer").filter("item_id is not null")
    n_parts = max(1, math.ceil(items.count() / index_items))

    @lru_cache(maxsize=1)
    def part(k: int) -> list[tuple[int, str, str]]:
        return [(r.item_id, *(split_item(r.question) if r.answer is None else (r.question, r.answer)))
                for r in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == k).collect()]

    statistics = ItemStatistics()
    for k in range(n_parts):
        statistics.add(part(k))
    result = None
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, {RESULT}"
    for k in range(n_parts):
        index = build_index(part(k), statistics)
        if index is not None:
            found = docs.select("doc_id", "text").mapInArrow(_find(index, least_score, least_overlap), schema)
            result = found if result is None else result.unionAll(found)
    return result if result is not None else docs.sparkSession.createDataFrame([], schema)
