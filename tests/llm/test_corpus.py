"""Sharding, mixing, web pages, languages and the pipeline."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from llm_rows import SCHEMA, make_docs, odd_texts, prose

import corpus_pipeline
from eventide.llm import sharding
from eventide.llm.html_extraction import extract_main_text, main_text, match_trees, page_blocks, parse
from eventide.llm.language import fit_trigrams, identify_languages, text_scores
from eventide.llm.mixing import mix_sources, source_targets
from eventide.llm.sharding import shard_by_size, with_shard


def smallest_capacity(sizes, shards):
    """By trying every capacity in turn."""
    capacity = max(sizes)
    while True:
        used, filled = 1, 0
        for size in sizes:
            if filled + size > capacity:
                used, filled = used + 1, 0
            filled += size
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("driver_ends", [100_000, 3])
def test_shards_are_as_small_as_possible(spark, odd_texts, driver_ends, monkeypatch):
    monkeypatch.setattr(sharding, "DRIVER_ENDS", driver_ends)
    texts = [*odd_texts[:15], *odd_texts[16:], *(prose(k, 30 + 7 * k) for k in range(50, 60))]
    docs = make_docs(spark, texts).withColumnRenamed("lang", "size").withColumnRenamed("source", "shard")
    rows = shard_by_size(docs, 4).collect()
    by_shard, shards_of = defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        by_shard[r.shard].append(r)
        shards_of[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in shards_of.values())
    assert all(sorted(r.slot for r in found) == list(range(len(found))) for found in by_shard.values())
    groups = []
    for r in sorted(rows, key=lambda r: (r.shard, r.slot)):
        if groups and groups[-1][0] == texts[r.doc_id]:
            groups[-1][1] += r["size"]
        else:
            groups.append([texts[r.doc_id], r["size"]])
    largest = max(sum(r["size"] for r in found) for found in by_shard.values())
    assert largest == smallest_capacity([g[1] for g in groups], 4)
    whole = with_shard(docs, 4)
    assert whole.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    assert {r.doc_id: r.shard for r in whole.collect()} == {r.doc_id: r.shard for r in rows}


def test_shards_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shard_by_size(empty).collect() == [] and with_shard(empty).collect() == []
    rows = spark.createDataFrame([(1, "a", "", "", 0)] * 3 + [(None, None, None, None, None)], SCHEMA)
    assert Counter(r["size"] for r in shard_by_size(rows, 2).collect()) == {2: 3, 1: 1}


def test_targets_share_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 400, "c": 300, None: 290}
    rows = [(i, "w " * n, "", s, 0) for i, (s, n) in enumerate(sizes.items())]
    got = {r.source: (r.source_size, round(r.target, 6)) for r in source_targets(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Weights 3, 1, 2 and 3 again: "a" is full at 20, then the last source at 580; 900 are left for b and c by 1 to 2.
    assert got == {"a": (10, 20.0), "b": (400, 300.0), "c": (300, 600.0), None: (290, 580.0)}


def test_mixture_repeats_documents_near_the_targets(spark):
    docs = make_docs(spark, [f"w{i} x y z" for i in range(3_000)] + [None, ""])
    targets = {r.source: r for r in source_targets(docs).collect()}
    taken = [r for r in mix_sources(docs).collect()]
    assert sorted(taken) == sorted(mix_sources(docs.repartition(5)).collect())
    assert max(Counter(r.doc_id for r in taken).values()) <= 2
    for source, n in Counter(r.source for r in taken).items():
        assert abs(4 * n - targets[source].target) < 0.1 * targets[source].target
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_small_sources_come_near_their_targets(spark):
    sizes = [5 + (k * k) % 90 for k in range(600)]
    docs = make_docs(spark, ["w " * (n - 1) + f"x{k}" for k, n in enumerate(sizes)], source=lambda i: None if i % 12 == 0 else f"s{i % 12}")
    taken = Counter()
    for r in mix_sources(docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))).collect():
        taken[r.source] += len(r.text.split())
    for r in source_targets(docs).collect():
        assert abs(taken[r.source] - r.target) <= max(sizes)


def page(body):
    return f"<!DOCTYPE html><html lang='en'><head><title>T</title><script>var a='</p>';</script></head><body>{body}</body></html>"


def test_main_text_of_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>One  <b>two</b><br>three<p>Four<div class='comments'>me too</div></article>"
    plain = "<div id=top>Our site</div><div class=text><p>Story {0} begins.</p><p>It ends with {0}.</p></div><footer>x {0}</footer>"
    pages = [
        (1, "http://a.example/1", page(f"<nav><a href='/'>Home</a></nav>{article}<aside>See also</aside>")),
        (2, "http://a.example/2", page(f"<div class='ad'>Buy</div>{article}<footer>&copy; 1</footer>")),
        (3, None, None), (4, "", ""), (5, "x", "just text & more"), (6, "http://c.example/", "<article><p>cut off &lt;here"),
        *((10 + k, f"https://user@B.example:80/{k}", page(plain.format(k))) for k in range(5)),
    ]
    rows = spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert got == {
        1: "A & B\nOne two three\nFour", 2: "A & B\nOne two three\nFour", 3: "", 4: "", 5: "just text & more", 6: "cut off <here",
        **{10 + k: f"Story {k} begins.\nIt ends with {k}." for k in range(5)},
    }


@pytest.mark.parametrize("html, text", [
    ("<body class='has-sidebar'><p>Story</p><div class='sidebar'>More</div>", "Story"),
    ("<body class='sidebar'><p>Story</p><div class='wide menu'>More</div>", "Story"),
    ("<body><div id='page' class='header-fixed'><p>Story</p></div>", "Story"),
    ("<body><div class='menu'>Home</div><div class='sidebar'><div class='share'>Send</div><article class='widget'>Story</article></div>", "Story"),
    ("<body><main class='widget'><article>Story</article><div id='comments'><article>Me too</article></div></main>", "Story"),
])
def test_names_of_wrappers_do_not_hide_the_article(html, text):
    assert main_text(page_blocks(parse(html))) == text


@pytest.mark.parametrize("html, text", [
    ("<body><form id=aspnetForm><div class=menu>Home</div><div><p>A long story</div></form>", "A long story"),
    ("<body><form><article>Story</article></form>", "Story"),
    ("<body><article>Story</article><form><p>Write to us</form>", "Story"),
    ("<body><button class=top>Up<article>Story</article>", "Story"),
    ("<body><article>Story<div class='comment-section'>Me too</div></article><div class='user-comments'>And me</div>", "Story"),
    ("<body><div class='post has-comments'>Story</div>", "Story"),
])
def test_forms_buttons_and_comments(html, text):
    assert main_text(page_blocks(parse(html))) == text


def test_wrappers_of_layouts(spark):
    """An empty first page, two layouts on a host, and the same box in every article."""
    news = "<div id=top>Our site</div><div class=text><p>News {0} came.</div>"
    story = "<main><div class=box>Read our guide</div><div class=part>Story {0} began.</div></main><div id=end>Bye</div>"
    pages = [(0, ""), *((k, page(news.format(k))) for k in range(1, 6)), *((k, page(story.format(k))) for k in range(6, 12)), (12, None)]
    rows = spark.createDataFrame([(k, "http://a.example/x", html) for k, html in pages], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert got == {0: "", 12: "", **{k: f"News {k} came." for k in range(1, 6)}, **{k: f"Story {k} began." for k in range(6, 12)}}
    assert extract_main_text(rows.limit(0)).collect() == []


def test_tree_matching_keeps_order():
    one, two = (parse(f"<body>{s}</body>") for s in ("<nav></nav><div><p>a</div><main></main>", "<div><p>b</div><nav></nav><main></main>"))
    assert match_trees(one, two)[0] == 4


def test_language_model_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang is not null")
    model = fit_trigrams(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1").select("text", "lang").toArrow()
    best = text_scores(held_out["text"], model)[0].argmax(axis=1)
    assert np.mean(np.array(model.languages)[best] == np.array(held_out["lang"].to_pylist())) > 0.97


def test_rare_languages_and_none(spark):
    texts = [(f"the of and with this that {k}", "en") for k in range(400)] + [("ett svenska och att det", "sv"), (None, "da"), ("x", None)]
    labelled = spark.createDataFrame(texts, "text string, lang string")
    assert fit_trigrams(labelled, training_docs=20).languages == ["en", "sv"]
    pages = spark.createDataFrame([(1, "http://a.example.co.uk", "<html data-lang=en lang=sv>")] * 2 + [(None, None, None)], "page_id long, url string, html string")
    unlabelled = identify_languages(pages, fit_trigrams(labelled.where("lang is null")))
    assert [r.lang for r in unlabelled.collect()] == [None] * 3
    known = identify_languages(pages, fit_trigrams(labelled))
    assert unlabelled.columns == known.columns and {(r.page_id, r.declared) for r in known.collect()} == {(1, "sv"), (None, None)}
    assert identify_languages(pages.limit(0), fit_trigrams(labelled)).collect() == []


def test_languages_follow_all_evidence(spark):
    texts = [("fr", "le la les une dans pour que avec " * 9), ("en", "the of and with this that from is " * 9)]
    model = fit_trigrams(spark.createDataFrame([(t, lang) for lang, t in texts] * 3, "text string, lang string"))
    french, english = (f"<html lang={lang}><p>{text}</p></html>" for lang, text in texts)
    pages = [(k, f"http://a.example.fr/{k}", french) for k in range(8)] + [(k, f"http://b.example.com/{k}", english) for k in range(10, 18)]
    odd = [(20, "http://a.example.fr/x", None), (21, "http://b.example.com/x", "<p></p>"), (22, None, texts[0][1]), (23, "http://c.example.org", "<html lang=fr>")]
    rows = spark.createDataFrame([(*p, "best") for p in pages + odd], "page_id long, url string, html string, lang string")
    got = {r.page_id: r.lang for r in identify_languages(rows, model).collect()}
    assert got == {**{k: "fr" for k in range(8)}, **{k: "en" for k in range(10, 18)}, 20: "fr", 21: "en", 22: "fr", 23: "fr"}


def test_pipeline_stages(spark, tmp_path):
    item = prose(70, 40)
    clean = [prose(k, 120) for k in range(80, 110)]
    texts = [*clean, clean[0], clean[1] + " more", f"{prose(71, 60)} {item}", "too short", None, "### " * 80]
    make_docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    n = len(clean)
    assert left == {"quality_rules": {*range(n + 3)}, "near_dedup": {*range(n), n + 2}, "decontaminate": {*range(n)}}
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert {r.doc_id for r in out.collect()} <= {*range(n)}


def test_pipeline_keeps_odd_rows_whole(spark, tmp_path):
    same, other = prose(90, 120), prose(91, 120)
    rows = [(None, same, "en", None, 1, "q"), (None, other, "en", None, 1, "q"), (7, same + " more", "en", "s", 1, "q"), (8, prose(92, 120), None, "s", 1, "q"),
            (8, prose(92, 120), None, "s", 1, "q"), (8, prose(93, 120), "en", "s", 1, "q"), (9, None, None, None, None, None), (10, "", "", "", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA + ", quality string")
    cleaned = corpus_pipeline.quality_rules(spark, docs, str(tmp_path))
    assert cleaned.columns == docs.columns and cleaned.count() == 6
    kept = corpus_pipeline.near_dedup(spark, cleaned, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.text[:40] for r in kept.collect()) == sorted(t[:40] for t in (same, other, prose(92, 120), prose(93, 120)))
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
