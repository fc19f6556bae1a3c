"""Quality rules: reject documents by simple counts and by how unlike trusted text they read.

The verdict compares two multinomials over hashed words and word pairs: one
counted over trusted documents, one over the whole corpus. A document's score is
its log-likelihood ratio between them per counted term, so long and short
documents compare. Half of the trusted documents are kept out of the counts; the lowest score
that those normally reach is the threshold. Every document is measured against it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.textscan import TextSlice, count_within, hash_spans, mix, scan_texts

BUCKETS = 1 << 16          # size of the hashed term space, and so of the model
LOST_SHARE = 0.005         # share of trusted documents that may score below the threshold
REPEAT_WINDOW = 8          # words of a window that counts as repeated
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, score double, kept boolean")


@dataclass
class QualityModel:
    """Log ratio of trusted to corpus frequency per bucket, and the least score to keep; None keeps all."""

    weights: np.ndarray | None
    threshold: float | None


def _terms(part: TextSlice, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of every pair of neighbouring words, with the text it is in."""
    words = part.word_hashes()
    text = part.word_text()
    first, pairs = part.windows(words, 2)
    terms = np.concatenate([words, pairs]) % np.uint64(buckets)
    return terms.astype(np.int64), np.concatenate([text, text[first]])


def _repeats_in_text(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again


def text_counts(part: TextSlice) -> dict[str, np.ndarray]:
    """The counts the base rules use, per text of the slice."""
    words = part.word_hashes()
    text = part.word_text()
    first, windows = part.windows(words, REPEAT_WINDOW)
    again = first[_repeats_in_text(windows ^ mix(text[first]))]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, again, 1)
    np.subtract.at(covered, again + REPEAT_WINDOW, 1)

    # Lines end at a newline and at the end of a text; only lines with a word count.
    breaks = np.flatnonzero(part.data == 0x0A)
    starts = np.union1d(breaks + 1, part.bounds[:-1][np.diff(part.bounds) > 0])
    starts = starts[starts < len(part.data)]
    next_break = np.append(breaks, len(part.data))[np.searchsorted(breaks, starts)]
    line_text = np.searchsorted(part.bounds, starts, side="right") - 1
    ends = np.minimum(next_break, part.bounds[line_text + 1])
    filled = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    keys = hash_spans(part.data, starts[filled], ends[filled]) ^ mix(line_text[filled])
    _, first_line = np.unique(keys, return_index=True)
    n_lines = np.bincount(line_text[filled], minlength=part.n_texts)
    n_distinct = np.bincount(line_text[filled][first_line], minlength=part.n_texts)

    return {
        "n_words": np.diff(part.word_bounds),
        "word_chars": count_within(part.is_word & ((part.data & 0xC0) != 0x80), part.bounds),
        "n_symbols": count_within(_SYMBOLS[part.data], part.bounds),
        "n_dup_lines": n_lines - n_distinct,
        "n_repeat_words": count_within(np.cumsum(covered[:-1]) > 0, part.word_bounds),
    }


def _scores(part: TextSlice, weights: np.ndarray) -> np.ndarray:
    terms, text = _terms(part, len(weights))
    n = np.bincount(text, minlength=part.n_texts)
    total = np.bincount(text, weights=weights[terms], minlength=part.n_texts)
    return np.divide(total, n, out=np.zeros(len(n)), where=n > 0)


def _judge(column: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    parts = []
    for part in scan_texts(column):
        row = text_counts(part)
        row["base_failed"] = (row["n_words"] < MIN_WORDS) | (
            100 * row["n_repeat_words"] > MAX_REPEAT_PERCENT * row["n_words"])
        row["score"] = np.zeros(part.n_texts) if model.weights is None else _scores(part, model.weights)
        good = np.ones(part.n_texts, dtype=bool) if model.threshold is None else row["score"] >= model.threshold
        row["kept"] = good & ~row["base_failed"]
        parts.append(row)
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}


def _term_counts(buckets: int) -> Callable:
    """Per task: how often each bucket occurs in all its texts and in the trusted ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(buckets, dtype=np.int64), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            is_trusted = batch.column(0).to_numpy(zero_copy_only=False)
            for part in scan_texts(batch.column(1)):
                terms, text = _terms(part, buckets)
                corpus += np.bincount(terms, minlength=buckets)
                target += np.bincount(terms[is_trusted[part.first + text]], minlength=buckets)
        found = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(corpus[found]), pa.array(target[found])],
                                         ["bucket", "corpus", "target"])

    return count


def fit_quality_model(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, lost_share: float = LOST_SHARE) -> QualityModel:
    """Fit the verdict from labelled documents (`doc_id`, `quality` 0/1, `toxic` 0/1) and the whole corpus.

    Every document labelled good and not toxic takes part: by a hash of its id it
    is either trusted text or helps to set the threshold. The corpus side counts
    every document. Without labels for both nothing is rejected.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    good = (labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("trusted")).distinct().hint("shuffle_hash"))
    # Ids with an even hash can be trusted text, the others set the threshold: each half of the texts meets the labels once.
    even = F.col("doc_id").isNotNull() & (F.xxhash64("doc_id") % 2 == 0)
    texts = (docs.filter(even).join(good.filter(even), "doc_id", "left").select(F.coalesce("trusted", F.lit(False)).alias("trusted"), "text")
             .unionAll(docs.filter(~even).select(F.lit(False), "text")))
    rows = (texts.mapInArrow(_term_counts(buckets), "bucket long, corpus long, target long")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).collect())
    corpus, target = np.ones(buckets), np.ones(buckets)
    for row in rows:
        corpus[row.bucket] += row.corpus
        target[row.bucket] += row.target
    if target.sum() == buckets:  # no trusted text
        return QualityModel(None, None)
    weights = np.log(target / target.sum()) - np.log(corpus / corpus.sum())
    held = docs.filter(~even).join(good.filter(~even), "doc_id", "left_semi")
    judged = judge_documents(held, QualityModel(weights, None)).filter("kept")
    threshold = judged.agg(F.percentile_approx("score", lost_share, 100_000)).first()[0]
    return QualityModel(weights, threshold)


def judge_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of docs: `doc_id`, the base counts, `base_failed`, `score` and `kept`.

    A null or empty text has no words and fails the base rules. Repeated rows are
    judged alike; other columns of docs are ignored.
    """
    names = [c.split()[0] for c in RESULT.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _judge(batch.column(1), model)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[k]) for k in names)],
                                                 ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {dict(docs.dtypes)['doc_id']}, {RESULT}")


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of docs that the quality rules keep, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_judge(batch.column(at), model)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
