"""Shards, mixes, pages and preference pairs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from shoppulse.llm import mixing, pages, preferences, queries, sharding
from shoppulse.sources.tables import read_table


def test_shards_hold_every_row_once(spark, scratch):
    rows = [(i % 7 if i % 3 else None, f"text {i % 5}" if i % 4 else None, i) for i in range(203)]
    path = os.path.join(scratch, "docs")
    spark.createDataFrame(rows, "doc_id long, text string, slot int").write.parquet(path)
    docs = spark.read.parquet(path)
    shards = sharding.shuffled_shards(docs, 10, seed=3, bucket_bytes=500)
    got = shards.collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(r[:2] for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(10)) and {len(s) for s in slots.values()} == {20, 21}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffled_shards(docs, 10, seed=3, bucket_bytes=500).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    other = sharding.shuffled_shards(docs, 10, seed=4, bucket_bytes=500).collect()
    assert sorted(map(str, got)) != sorted(map(str, other))
    sharding.write_shards(shards, os.path.join(scratch, "shards"))
    assert spark.read.parquet(os.path.join(scratch, "shards")).where("shard = 3").count() == len(slots[3])
    few = sharding.shuffled_shards(docs, 10, seed=3, bucket_bytes=500, most_buckets=3)
    assert sorted((r["shard"], r["slot"]) for r in few.collect()) == sorted((s, i) for s, n in slots.items() for i in range(len(n)))
    assert sharding.shuffled_shards(docs.limit(0), 10).count() == 0
    assert {r["shard"] for r in sharding.shuffled_shards(docs.limit(2), 10).collect()} <= set(range(10))


def test_training_shards_are_written_whole(spark, small_tables, scratch, monkeypatch):
    path = os.path.join(scratch, "shards")
    monkeypatch.setattr(queries, "new_work_dir", lambda *_: path, raising=False)
    places = {(r["doc_id"], r["shard"], r["slot"]) for r in queries.training_shards(spark, small_tables).collect()}
    docs, written = read_table(spark, small_tables, "documents"), spark.read.parquet(path)
    assert sorted(map(str, written.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in written.collect()} == places


def plain_targets(sizes, weights, repeats):
    """Share by weight; cap; share what is above the caps again, until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        free = [s for s in order if s not in capped]
        level = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > repeats * sizes[s] + 1e-9]
        if not over:
            return capped | {s: level * weight[s] for s in free}
        capped |= {s: repeats * sizes[s] for s in over}


@pytest.mark.parametrize("bucket_rows", [1_000, 7])
def test_mix_meets_its_targets(spark, bucket_rows):
    sources = ["b"] * 400 + ["a"] * 100 + ["Z"] * 10 + [None] * 90 + ["é"] * 3
    rows = [(i, s, " ".join(["w"] * (5 + i % 11)), 0) for i, s in enumerate(sources)] + [(9000, "empty", "", 0), (9001, "b", None, 0), (None, "b", "x y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    got = mixing.mix_amounts(docs, bucket_rows=bucket_rows).collect()
    assert len(got) == len(rows)
    sizes: Counter = Counter()
    taken: Counter = Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    want = plain_targets(sizes, mixing.WEIGHTS, mixing.MAX_REPEATS)
    for r in got:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - want[s]) <= 32 for s in sizes)
    assert sum(sizes.values()) - 32 <= sum(taken.values()) <= sum(sizes.values())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_amounts(docs.repartition(5)).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "position"]
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: r["taken"] // r["size"] for r in got if r["taken"]})
    assert mixing.mix_amounts(docs.limit(0)).count() == mixing.mix_documents(docs.limit(0)).count() == 0


def test_stored_mix_can_be_put_in_order(spark, scratch):
    rows = [(i, "ab"[i % 3 > 0], " ".join(["w"] * (5 + i % 7)), 0.5) for i in range(600)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, source string, text string, Position double"), weights=(3, 1))
    queue = [(r["doc_id"], r["position"]) for r in mixed.collect()]
    path = os.path.join(scratch, "mix")
    mixed.repartition(7, "doc_id").write.parquet(path)
    stored = [(r["doc_id"], r["position"]) for r in spark.read.parquet(path).orderBy("position").collect()]
    assert sorted(queue, key=lambda x: x[1]) == queue and sorted(stored) == sorted(queue)
    assert [x[1] for x in stored] == [x[1] for x in queue] and len(set(queue)) == len(queue) > len({x[0] for x in queue})
    # Any stretch of it has the sources in the same proportion as the whole.
    words = [[len(rows[i][2].split()) for i, _ in part if rows[i][1] == "a"] for part in (stored[:300], stored[300:600])]
    assert abs(sum(words[0]) - sum(words[1])) < 100


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar">
<header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>
<div id="page"><article><header><h1>Head &amp; shoulders</h1></header><p>First <b>bold<br>line
 here<p>Second&nbsp;one &lt;x&gt;</b><ul><li>item a<li>item b</ul><div class="box">Read our app</div>
<aside>Aside</aside><script>var x = "</p>";</script><form>Name</form><p>{}</p>
<section class="reader-comments"><p>Nice</p></section></article></div><footer>&copy; us</footer></body></html>"""


def test_main_text_of_an_article():
    lines = ["Head & shoulders", "First bold line here", "Second one <x>", "item a", "item b", "Read our app", "own"]
    assert pages.main_text(PAGE.format("own")) == "\n".join(lines)
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<script>x</script>") == ""
    assert pages.main_text("plain &eacute; text") == "plain é text"
    assert pages.main_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize("names", ['class="post category-social tag-cookies"', 'id="promo-42"', 'class="comment"'])
def test_names_do_not_take_article_text_away(names):
    parts = '<section id="related-work">Work</section><div id="how-to-share-files">Files</div><h2 id="navigation">Stars</h2>'
    beside = '<div class="cookie-notice">Cookies</div><div id="comments">Nice</div>'
    page = f"<article {names}>{parts}{beside}</article>"
    assert pages.main_text(page) == "Work\nFiles\nStars"
    assert pages.main_text(f'<div class="sidebar-left">{page}</div><div class="sidebar"><article>Teaser</article></div>') == "Work\nFiles\nStars"
    assert pages.main_text('<div class="post category-social">Post</div><div class="social">Follow</div>') == "Post"


def test_boxes_on_many_pages_of_a_host_go(spark):
    whole = "<article><div>the same article on every page of the host</div></article>"
    rows = [(i, f"https://A.example.com/{i}", PAGE.format(f"page {i}")) for i in range(12)]
    rows += [(100 + i, f"http://b.example.com:80/{i}", whole) for i in range(12)]
    rows += [(200, "https://c.example.com/", PAGE.format("single")), (201, None, PAGE.format("no host")), (202, "https://a.example.com/x", None)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(df).collect()}
    assert len(got) == len(rows)
    assert all("Read our app" not in got[i] and got[i].endswith(f"page {i}") for i in range(12))
    assert all(got[100 + i] == "the same article on every page of the host" for i in range(12))
    assert "Read our app" in got[200] and "Read our app" in got[201] and got[202] == ""
    assert pages.extract_pages(df.limit(0)).count() == 0


def test_copies_of_an_article_keep_its_parts(spark):
    parts = "<section>one part</section><ul><li>a list</ul><section>another part</section><div>last part</div>"
    rows = [(i, f"https://a.example.com/{i}", f"<nav>{i}</nav><article>{parts}</article>") for i in range(8)]
    rows += [(100 + i, f"https://a.example.com/x{i}", PAGE.format(f"page {i}")) for i in range(12)]
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == "one part\na list\nanother part\nlast part" for i in range(8))
    assert all("Read our app" not in got[100 + i] for i in range(12))


def test_site_text_in_small_blocks_goes_and_shared_passages_stay(spark):
    site = "<h2>Follow the site</h2><blockquote>Our motto</blockquote><span>Read more here</span>"
    page = "<article><p>Own text of page {0}, <b>as told</b> by its author number {0}, long enough.</p>{1}{2}</article>"
    rows = [(i, f"https://a.example.com/{i}", page.format(i, site, "<p>A shared passage</p>" if i < 7 else "")) for i in range(20)]
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(20):
        own = f"Own text of page {i}, as told by its author number {i}, long enough."
        assert got[i] == own + ("\nA shared passage" if i < 7 else "")


@pytest.mark.parametrize("broadcast", [500_000, 0])
def test_templates_do_not_depend_on_the_size_of_the_host(spark, monkeypatch, broadcast):
    monkeypatch.setattr(pages, "BROADCAST_TEMPLATES", broadcast)
    page = "<article><p>Own text of page {}, long enough.</p>{}</article>"
    rows = [(i, f"https://a.example.com/{i}", page.format(i, "<div>Our offer</div>" if i < 8 else "")) for i in range(200)]
    got = pages.extract_pages(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")).collect()
    assert len(got) == 201 and all(r["text"] == f"Own text of page {r['page_id']}, long enough." for r in got)


@pytest.mark.parametrize("comments", ['<article class="comment">Nice</article>', '<section><article id="comment-7" class="reply">Nice, ' + "really " * 40 + "nice</article></section>"])
def test_comments_marked_up_as_articles_go(comments):
    story = "<p>The story.</p><div class='comment-body'>So true</div>"
    assert pages.main_text(f"<article>{story}{comments}</article>") == "The story."
    assert pages.main_text(f"<article>{story}</article><section class='comments'>{comments}</section>") == "The story."
    assert pages.main_text(f"<main>{story}{comments}</main>".replace("<div class='comment-body'>So true</div>", "")) == "The story."
    assert pages.main_text(f"<div>The story.</div><div class='comments'>{comments}</div>") == "The story."


def test_parts_that_few_articles_share_stay(spark):
    shared = "<div>Wash the rice until the water runs clear, then let it rest for half an hour.</div>"
    table = "<table><tr><td>Serves</td><td>4</td></tr></table>"
    rows = []
    for i in range(400):
        own = [f"<p>Step {k} of recipe {i}, told at some length.</p>" for k in range(1 + i % 4)]
        rows.append((i, f"https://a.example.com/{i}", f"<article>{''.join(own)}{(shared + table) if i < 5 else ''}<p>Enjoy recipe {i}.</p></article>"))
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("runs clear" in got[i] and "Serves 4" in got[i] for i in range(5))
    assert all(got[i].endswith(f"Enjoy recipe {i}.") for i in range(400))


def test_page_functions_travel_to_workers_without_the_package():
    import subprocess
    import sys

    from pyspark import cloudpickle

    job = cloudpickle.dumps((pages.page_hashes, pages.main_text))
    code = "import pickle, sys; f, g = pickle.loads(sys.stdin.buffer.read()); f('<p>a'); print(g('<article class=x>b'))"
    # In an empty folder, Python finds the installed libraries but not this package.
    path = os.pathsep.join(p for p in sys.path if p and not os.path.isdir(os.path.join(p, "shoppulse")))
    done = subprocess.run([sys.executable, "-c", code], input=job, capture_output=True, cwd="/", env={**os.environ, "PYTHONPATH": path})
    assert done.stdout.decode().strip() == "b", done.stderr.decode()


def test_deeply_nested_pages_take_time_in_proportion():
    import time

    def seconds(depth):
        page, start = "<div>" * depth + "deep", time.process_time()
        assert pages.main_text(page) == "deep"
        return time.process_time() - start

    seconds(1_000)
    assert seconds(40_000) < 20 * max(seconds(4_000), 0.01)


def test_preference_pairs(spark):
    schema = "conv_id long, turn long, role string, text string, part string"
    # Chat turns made up for this test.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (1, 3, "assistant", "yes"), (2, 0, "user", "same"), (None, 0, None, None), (3, 0, "assistant", "only")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "less"), (1, 3, "assistant", "yes"), (2, 0, "user", "same"), (None, 0, None, "")]

    def df(rows):
        return spark.createDataFrame([(*r, "x") for r in rows], schema)

    got = preferences.format_preferences(df(chosen), df(rejected)).collect()
    parts = Counter((r["conv_id"], r["part"], r["turn"]) for r in got)
    assert parts == Counter(
        [(1, "prompt", 0), (1, "prompt", 1), (2, "prompt", 0), (3, "chosen", 0), (None, "chosen", 0), (None, "rejected", 0)]
        + [(1, side, turn) for side in ("chosen", "rejected") for turn in (2, 3)]
    )
    for r in got:
        if r["part"] != "prompt" and r["role"] == "assistant":
            assert r["rendered"][r["loss_from"] : r["loss_to"]] in ("yes", "only")
        else:
            assert r["loss_from"] is None and r["loss_to"] is None
    assert preferences.format_preferences(df([]), df([])).count() == 0
