"""Phrases, repeated lines and token alignment against plain versions, on small made-up rows that include odd ones."""

import hashlib
import os
import random
import re
import string
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from churnlens.llm import byte_bpe, phrases, repeated_lines, repeated_passages, token_alignment
from churnlens.llm.blocks import pack
from churnlens.llm.textscan import scan_texts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, n_chars long, keep string, line string, n long"
VOCAB = ["ka", "lon", "Mirat", "né", "ru", "sévo", "ti", "É", "x'll", "12", "日本"]


def made_up(docs_per_lang, seed=1):
    """Rows with repeated lines and phrases, then odd ones; other columns are named like columns of results."""
    rng = random.Random(seed)
    lines = [" ".join(rng.choice(VOCAB) for _ in range(rng.randint(1, 12))) for _ in range(12)]
    marks = [" ", "  ", "\t", ", ", ". ", "\n"]
    texts = []
    for _ in range(docs_per_lang):
        words = "".join(rng.choice(VOCAB) + rng.choice(marks) for _ in range(rng.randint(0, 60)))
        own = [rng.choice(lines) for _ in range(rng.randint(0, 5))]
        texts.append("\n".join([words, *own, f"  {rng.choice(lines).upper()}\r"]))
    odd = [None, "", "\n\n", " ", "a▁b", "<|endoftext|> <s>", "x" * 20_000, f"{lines[0]}\n" * 500, "tail  ", "\ttab\x00"]
    rows = [(lang, text) for lang in ("en", None) for text in texts + odd]
    return [(i, text, lang, 0, "yes", "x", 1) for i, (lang, text) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up(60)


def plain_phrases(rows, top, least):
    n, counts = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        usable = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in usable.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * usable[q]}
        scored = []
        for p, a in usable.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_a_plain_count(spark, rows, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.mine_phrases(docs, top=top, least_count=4).collect())) == plain_phrases(rows, top, 4)


def test_tiles_count_what_they_take():
    ids = np.arange(10, 10 + phrases.RANKED, dtype=np.uint64)
    rng = np.random.default_rng(3)
    left, right = (ids[rng.integers(0, phrases.TILE, 40_000)] for _ in range(2))
    tiles = phrases._Tiles(ids)
    assert not tiles.add(left, right).any() and not tiles.add(left[:5], right[:5]).any()
    assert tiles.add(np.array([3], np.uint64), ids[:1]).all()
    counted = {(a, b): n for i, j, k in tiles.counts() for a, b, n in zip(i.tolist(), j.tolist(), k.tolist())}
    assert counted == Counter(zip(left.tolist(), right.tolist())) + Counter(zip(left[:5].tolist(), right[:5].tolist()))


def plain_lines(rows, least_docs=3, least_chars=20):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= least_chars:
                holders[key(line)].add(i)
    found = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < least_docs or i == max(holders[key(x)])]
        found.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("batch", [3, 10_000])
def test_repeated_lines_match_a_plain_version(spark, rows, batch):
    """Repeated rows, a row without id, and two texts under one id are included; small batches cut groups of lines apart."""
    more = [*rows, rows[0], (None, *rows[1][1:]), (rows[2][0], *rows[3][1:])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = spark.createDataFrame(more, SCHEMA).repartition(3)
        found = sorted(map(tuple, repeated_lines.drop_repeated_lines(docs).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == plain_lines(more)
    assert sum(r[2] for r in found) > 100


def test_a_line_in_most_documents_spans_ranges(spark):
    rows = [(i, f"A line that nearly all documents have\nown {i}", "en", 0, "", "", 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    keys = repeated_lines.line_keys(docs).repartitionByRange(8, "hash", "check", "doc_id")
    sizes = [len(part) for part in keys.rdd.glom().collect()]
    assert max(sizes) < 1000
    found = {r.doc_id: r.n_dropped for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert found == {i: int(i < 3999) for i in range(4000)}


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(rows, models):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    a.encode_special_tokens = True
    a_bytes = token_alignment.byte_level_tokens(a.to_str())
    b_bytes = [b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
    for i in range(256):
        b_bytes[b.piece_to_id(f"<0x{i:02X}>")] = bytes([i])
    texts = []
    for i, text, *_ in rows:
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(b_bytes[x] for x in ids_b) != f" {text}".encode():
            ids_a, ids_b = [], []
        groups, end_a, end_b, own_a, own_b, rest_a, rest_b = [], 0, 0, [], [], ids_a[:], ids_b[:]
        while rest_a or rest_b:
            if end_a <= end_b:
                own_a.append(rest_a.pop(0))
                end_a += len(a_bytes[own_a[-1]])
            else:
                own_b.append(rest_b.pop(0))
                end_b += len(b_bytes[own_b[-1]])
            if end_a == end_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        texts.append((i, len(ids_a), len(ids_b), groups))
    counts = Counter((x[-1], y[-1]) for *_, groups in texts for x, y in groups)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    found = []
    for i, n_a, n_b, groups in texts:
        links = [(x[-1], y[-1]) for x, y in groups]
        listed = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        found.append((i, n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
                      sum(counts[p] for p in links), hashlib.sha256(listed.encode()).hexdigest() if groups else ""))
    return sorted(found, key=repr)


@pytest.mark.parametrize("frequent_pairs", [0, 20, 1 << 19])
def test_alignment_matches_a_plain_version(spark, rows, models, frequent_pairs):
    """Whatever the number of pairs that tasks look up themselves, the others are joined."""
    rows = [(i, (text or "")[:3000] if text else text, *rest) for i, text, *rest in rows]
    more = [*rows, rows[0], (None, *rows[1][1:])]
    docs = spark.createDataFrame(more, SCHEMA).repartition(3)
    found = token_alignment.align_tokenizers(docs, *models, frequent_pairs=frequent_pairs)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_alignment(more, models)


def test_overlapping_intervals_share_a_group():
    starts, ends = np.array([0, 0, 2, 3, 5, 5, 9]), np.array([2, 3, 3, 5, 9, 7, 10])
    assert token_alignment.group_tokens(starts, ends).tolist() == [0, 0, 0, 1, 2, 2, 3]


def test_empty_tables(spark, models):
    none = spark.createDataFrame([], SCHEMA)
    assert phrases.mine_phrases(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert token_alignment.align_tokenizers(none, *models).count() == 0


@pytest.fixture(scope="module")
def patterned():
    """Two long words whose letters change places in a pattern that cancels out in hashes made of sums of powers."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_patterned_words_have_their_own_hashes(patterned):
    for size in (8, 300, 512, 513, 1024):
        texts = pa.array([w[:size] for w in patterned] + [patterned[0][:size] + "a"])
        assert len({h for part in scan_texts(texts) for h in part.word_hashes().tolist()}) == 3


def test_patterned_words_are_told_apart(spark, patterned):
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(12)) + f" {w}") for i, w in enumerate(patterned)],
                                 "doc_id long, text string")
    assert {r.n_removed for r in repeated_passages.cut_repeats(docs).collect()} == {0}
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_anchors_of_many_blocks_are_answered_in_linear_time():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 32, 200_000, dtype=np.uint32)
    asked = [np.sort(rng.choice(pool, 600)) for _ in range(600)]
    table = pa.table({"block": range(600), "bucket": [0] * 600, "asked": pa.array([pack(x) for x in asked], pa.binary())})
    start = time.process_time()
    replies = repeated_passages._answer_anchors(table).column("reply").to_pylist()
    assert time.process_time() - start < 5  # marking each block against all shared anchors anew takes over 20 s
    times = Counter(np.concatenate(asked).tolist())
    for own, reply in list(zip(asked, replies))[::50]:
        marks = np.unpackbits(np.frombuffer(reply, dtype=np.uint8), count=len(own))
        assert marks.tolist() == [int(times[x] > 1) for x in own.tolist()]
