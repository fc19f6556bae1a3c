"""The text operators against brute force, on small made-up rows that include odd ones."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import (
    byte_bpe,
    decontaminate,
    license_scan,
    near_duplicates,
    page_text,
    quality,
    repeated_passages,
    shards,
    token_files,
    token_rollup,
)
from churnlens.llm.pretokens import SPLIT_PATTERN
from churnlens.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
VOCAB = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sé", "ti") for b in ("", "n", "rat", "vo", "x'll", "12")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCAB) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, a near copy, a shared passage, and odd texts: null, empty, blank, other white space, one very long word."""
    base, passage = prose(1, 120), prose(2, 20)
    return {1: base, 2: base, 3: base.replace("karat", "other", 1), 4: f"{prose(3, 40)} {passage} {prose(4, 30)}",
            5: f"{passage}\n{prose(5, 50)}\n\n{prose(6, 9)}", 6: None, 7: "", 8: " \t\n ", 9: "one two", 10: "one two",
            11: "a  b\n\n c d　e 😀 don't 'S 's  ", 12: "x" * 30_000, 13: prose(7, 3000), 14: f"{prose(8, 12)}\n" * 6,
            15: passage[:60]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with a column whose name is also one of a result's."""
    rows = [(i, t, "en", "web", len(t or ""), "yes") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_counts_of_the_quality_rules(docs, texts):
    found = by_id(quality.judge_documents(docs, quality.QualityModel(None, None)))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        covered = {p for k, w in enumerate(windows) if times[w] > 1 for p in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and row.kept != row.base_failed


def test_quality_model_rejects_unlike_text(spark):
    good = [(i, prose(i, 60)) for i in range(200)]
    junk = [(1000 + i, prose(i, 60).replace(" ", "## ")) for i in range(60)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in good + junk], "doc_id long, quality int, toxic int")
    kept = by_id(quality.keep_good_documents(docs, quality.fit_quality_model(docs, labels)))
    assert len([i for i in kept if i < 1000]) >= 195 and not [i for i in kept if i >= 1000]


def test_quality_model_counts_every_trusted_document(spark):
    n, buckets = 44_000, quality.BUCKETS
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    model = quality.fit_quality_model(docs, docs.selectExpr("doc_id", "1 as quality", "0 as toxic"))
    # All texts are one word, so its weight, the least of all, tells how many of them were counted as trusted text.
    share = np.exp(model.weights.min()) * (n + 1) / (n + buckets)
    assert round((share * buckets - 1) / (1 - share)) == docs.filter(F.xxhash64("doc_id") % 2 == 0).count() > 20_000


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = by_id(near_duplicates.near_duplicates(docs))
    for i, own in sets.items():
        alike = {j for j, other in sets.items() if own and len(own & other) >= 0.8 * len(own | other)} | {i}
        assert (found[i].group_id, found[i].n_links) == (min(alike), len(alike) - 1)


def test_large_group_of_near_copies(spark):
    """More texts than one node or block holds: all are linked, each counted once."""
    words = prose(9, 400).split()
    rows = [(i, " ".join([*words[:i], f"w{i}", *words[i + 1:]])) for i in range(300)]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {(r.group_id, r.n_links) for r in found.values()} == {(0, 299)}


def test_repeated_passages_match_brute_force(docs, texts):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    found = by_id(repeated_passages.cut_repeats(docs))
    for i, own in words.items():
        gone = {p for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for p in range(k, k + 13)}
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))
        assert found[i].text == " ".join(w for p, w in enumerate(own) if p not in gone)


def test_byte_bpe_equals_the_library(docs, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks))
    for i, text in texts.items():
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, folder = Tokenizer.from_file(path), fresh_dir(spark, "token-files")
    found = by_id(token_files.read_token_files(token_files.write_token_files(docs, folder, path), folder))
    start = 0
    for i, text in sorted(texts.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_shards_are_contiguous_and_even(spark):
    items = spark.createDataFrame([(i, 10 + i % 7) for i in range(1000)], "doc_id long, size long").repartition(5)
    rows = sorted(shards.balanced_shards(items, 7).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r["size"] for r in rows if r.shard == k) for k in range(7)]
    assert max(sizes) - min(sizes) <= 32
    for k in range(7):
        assert [r.slot for r in rows if r.shard == k] == list(range(sum(r.shard == k for r in rows)))


def test_main_text_of_pages(spark):
    def page(i, body):
        return (i, f"http://site.example/{i}", f"<html><nav><a>Home</a></nav>{body}<p>Made by us</p><footer>x</footer></html>")

    rows = [page(i, f"<article><h1>T {i}</h1><p>a &amp;\n b<br>c</article>") for i in range(4)]
    rows += [(10, None, None), (11, "http://other.example/", "<div>Just <b>te</b>xt<div class='comments'>me too</div></div>")]
    rows += [(20 + i, f"http://plain.example/{i}", f"<body><div>Our motto</div><div>story {i}</div></body>") for i in range(4)]
    found = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"T {i}\n\na & b c" for i in range(4)}, 10: "", 11: "Just text", **{20 + i: f"story {i}" for i in range(4)}}


def test_names_that_describe_a_page_do_not_hide_it(spark):
    rows = [(1, "<body class='has-sidebar'><article class='post comments-open'><p>story</p><div class='site-nav'>Home</div></article></body>"),
            (2, "<html class='menu'><body class='no-sidebar'><main id='share'>story<div class='big sidebar'>ads</div></main></body></html>"),
            (3, "<body class='sidebar'><div class='no-comments'>story</div><div class='related-posts'>more</div></body>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'http://blog.example/' as url", "html")
    assert {r.page_id: r.text for r in page_text.extract_main_text(pages.filter("page_id < 3")).collect()} == {1: "story", 2: "story"}
    assert page_text.extract_main_text(pages.filter("page_id = 3")).first().text == "story"


def test_leaked_benchmark_items(spark, docs):
    items = {1: prose(50, 25) + ". " + prose(51, 6), 2: prose(52, 40).replace("é", "e"), 3: None}
    rows = [(1, f"{prose(60, 200)} {items[1]} {prose(61, 80)}"), (2, items[2].upper()), (3, prose(62, 300)), (4, None)]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    leaks = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(1, 1), (2, 2)}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_licences_are_found_and_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", "code\nLicensed under CC BY-NC 4.0."),
            ("a/c/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/c/d/z.py", None),
            ("q.py", "no licence here"), (None, "x")]
    found = {r.path: (r.license, r.inherited_from) for r in license_scan.scan_licenses(
        spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/y.py": ("CC-BY-NC-4.0", None),
                     "a/c/COPYING": ("GPL-3.0", None), "a/c/d/z.py": ("GPL-3.0", "a/c"), "q.py": (None, None)}


def test_licence_texts_headers_and_tags_are_found(spark):
    """The real texts, with made-up owners and code around them."""
    texts, headers = dict(license_scan.full_texts()), {}
    for name, text in license_scan.HEADERS:
        headers.setdefault(name, []).append(text)
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some Body\n\n{text}", name) for name, text in texts.items()]
    rows += [(f"{name}/{i}.c", f"/*\n * prog.c - sorts things\n *\n * Copyright 2020 Some Body\n *\n * {text.replace('. ', '.\n *\n * ')}\n */\nint x;\n",
              name) for name, found in headers.items() for i, text in enumerate(found)]
    rows += [("MIT/x.py", "".join(f"# {line}\n" for line in texts["MIT"].splitlines()) + "import os\n" * 300, "MIT"),
             ("tag/a.c", "// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("tag/b.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
             ("tag/c.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\n", "MIT OR Apache-2.0"), ("BSD-3-Clause/src/y.py", "code", "BSD-3-Clause"),
             ("tag/d.py", "# one\n" * 50_000, None), ("tag/e.txt", "The software that we use is free for all of you to copy and change.", None)]
    found = {r.path: r.license for r in license_scan.scan_licenses(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()}
    assert found == {path: name for path, _, name in rows}


def test_token_totals_count_a_batch_once(spark):
    schema, store = "source string, lang string, tokenizer string, n_tokens long", fresh_dir(spark, "totals")
    old = spark.createDataFrame([("web", "en", "v1", 5), ("web", "en", "v1", 7), (None, "de", "v1", 2)], schema)
    new = spark.createDataFrame([("web", "en", "v2", 4)], schema)
    for _ in range(2):  # the second round repeats every batch
        token_rollup.commit_batch(store, "load", token_rollup.inserts(old))
        token_rollup.commit_batch(store, "revise", token_rollup.revisions(old.filter("n_tokens = 5"), new))
        token_rollup.commit_batch(store, "drop", token_rollup.deletes(old.filter("lang = 'de'")))
    assert {tuple(r) for r in token_rollup.totals(spark, store).collect()} == {("web", "en", "v1", 1, 7), ("web", "en", "v2", 1, 4)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for result in (near_duplicates.near_duplicates(none), repeated_passages.cut_repeats(none), byte_bpe.encode_texts(none, ranks),
                   quality.judge_documents(none, quality.QualityModel(None, None)), shards.balanced_shards(none.withColumn("size", none.doc_id), 3)):
        assert result.count() == 0


def test_pipeline_keeps_columns(spark, docs, tmp_path):
    docs.limit(0).select("doc_id", docs.doc_id.alias("quality"), docs.doc_id.alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select(docs.doc_id.alias("item_id"), "text").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 1 in ids and not ids & {2, 3, 6, 7, 8, 9, 10, 14}


def test_template_text_of_each_layout_is_left_out(spark):
    """A host without article elements that mixes two layouts, and one that repeats a line within its articles."""
    rows = [(i, f"<body class='post-{i}'><div class='news'><p>Daily news</p><p>report {i}</p><p>All rights reserved</p></div></body>") for i in range(4)]
    rows += [(i, f"<body class='post-{i}'><div class='shop'><p>Free delivery</p><p>offer {i}</p></div></body>") for i in range(4, 8)]
    layouts = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'http://mixed.example/' as url", "html")
    assert {r.page_id: r.text for r in page_text.extract_main_text(layouts).collect()} == {
        i: f"report {i}" if i < 4 else f"offer {i}" for i in range(8)}
    rows = [(i, f"<article><p>Tell a friend</p><p>A much longer story, number {i}</p></article>") for i in range(4)]
    articles = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'http://blog.example/' as url", "html")
    assert {r.text for r in page_text.extract_main_text(articles).collect()} == {f"A much longer story, number {i}" for i in range(4)}


def test_copies_of_an_article_are_no_template(spark):
    rows = [(i, f"<nav>{i}</nav><article><h1>Title</h1><p>story</p></article>") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'http://copies.example/' as url", "html")
    assert {r.text for r in page_text.extract_main_text(pages).collect()} == {"Title\n\nstory"}


def test_frames_adverts_comments_and_teasers(spark):
    rows = [(1, "<form action='/'><div><h1>Title</h1><p>story</p></div></form>"), (2, "<p>story</p><form>Search <input></form>"),
            (3, "<div class='widget'><p>story</p></div><div class='ad-slot'>buy</div><div class='reader-comments'>me too</div>"),
            (4, "<main><h1>Title</h1><article><p>A long story</p></article><article><p>More</p></article></main>"), (5, ""), (6, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "concat('http://h', page_id) as url", "html", "1 as host", "2 as part")
    found = [(r.page_id, r.text) for r in page_text.extract_main_text(pages.unionAll(pages)).orderBy("page_id").collect()]
    expected = {1: "Title\n\nstory", 2: "story", 3: "story", 4: "Title\n\nA long story", 5: "", 6: ""}
    assert found == [pair for pair in expected.items() for _ in range(2)]
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_leaks_do_not_depend_on_how_items_are_split(spark):
    items = {i: f"{prose(100 + i, 15 + 5 * i)}. {prose(200 + i, 6)}" for i in range(12)}
    rows = [(i, f"{prose(300 + i, 150)} {items[i % 12]} {prose(400 + i, 90)}") for i in range(30)] + [(30, None), (30, ""), (31, prose(9, 20_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1L as item_id", "0.5 as score")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = [sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in decontaminate.find_leaks(docs, benchmark, index_items=n).collect()) for n in (12, 3)]
    assert found[0] == found[1] and {(i, i % 12) for i in range(30)} <= {r[:2] for r in found[0]}
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0


def test_a_licence_text_of_any_name_and_length_is_passed_on(spark):
    texts = dict(license_scan.full_texts())
    rows = [("a/terms.txt", texts["GPL-3.0"]), ("a/b/x.py", "code"), ("c/notes.txt", "Released under the MIT License."), ("c/y.py", "code")]
    files = spark.createDataFrame(rows + rows[:2], "path string, text string").selectExpr("*", "'x' as license", "1 as passage")
    found = {r.path: (r.license, r.inherited_from) for r in license_scan.scan_licenses(files).collect()}
    assert found == {"a/terms.txt": ("GPL-3.0", None), "a/b/x.py": ("GPL-3.0", "a"), "c/notes.txt": ("MIT", None), "c/y.py": (None, None)}
    assert license_scan.scan_licenses(files.limit(0)).count() == 0
