"""Each operator against brute force, a round trip or held-out rows, with odd rows among them."""

import os
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vantage.llm import (exact_search, graph_search, lines, mixing, packing, pages, quality, similar,
                         token_files, toxicity)
from vantage.llm.encoding import WordEncoder, vocabulary

WORDS = ("river stone cloud paper window garden letter silver morning engine table summer copper "
         "bridge candle forest harbor island jacket kettle ladder market needle orange pencil").split()


def prose(seed, n=60):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "s", "ed"]) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string")


ODD = [(90, None, None, "x"), (91, "", "a", None), (92, " \n ", "b", "y"), (None, "no id here", "a", "z")]


def test_quality_separates_held_out_junk(spark):
    good, bad = [prose(i) for i in range(60)], [prose(i, 60).upper().replace(" ", "!! ") for i in range(60, 120)]
    weights, bias = quality.fit(good[:40] + bad[:40], np.array([1.0] * 40 + [0.0] * 40))
    rows = [(i, t, "s", "r") for i, t in enumerate(good[40:] + bad[40:])]
    scored = quality.score_texts(documents(spark, rows + ODD), weights, bias).collect()
    by_id = {r.doc_id: r.score for r in scored}
    assert all(by_id[i] > 0.5 for i in range(20)) and all(by_id[i] < 0.5 for i in range(20, 40))
    assert len(scored) == 44 and 0 <= by_id[90] == by_id[91] <= 1


def test_toxicity_gradient_matches_differences():
    index, real, words = toxicity.number([["a", "bad", "word"], ["some", "other", "words", "here"]])
    net = toxicity.GatedReader.new()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    label, weight = np.array([1.0, 0.0]), np.ones(2)

    def loss():
        p = toxicity.sigmoid(net.read(net.gates(net.inputs(words)[0])[index], real).astype(float))
        return -(label * np.log(p) + (1 - label) * np.log(1 - p)).mean()

    for name, g in net.gradients(words, index, real, label, weight).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value = net.p[name][at]
        net.p[name][at] = value + 1e-3
        up = loss()
        net.p[name][at] = value - 1e-3
        assert (up - loss()) / 2e-3 == pytest.approx(g[at], rel=1e-2)
        net.p[name][at] = value


def test_toxicity_finds_one_bad_word_in_a_long_text(spark):
    # "grumblefink" and its forms are insults made up for this test.
    def insulted(i):
        words = prose(i, 150).split()
        words[(i * 37) % 150] = "grumblefink" + ["", "s", "ed"][i % 3]
        return " ".join(words)

    net = toxicity.fit([insulted(i) for i in range(80)] + [prose(i, 150) for i in range(80, 240)],
                       np.array([1.0] * 80 + [0.0] * 160))
    rows = [(i, insulted(i) if i < 320 else prose(i, 150), "s", "r") for i in range(300, 340)]
    scored = {r.doc_id: r.score for r in toxicity.score_texts(documents(spark, rows + ODD), net).collect()}
    assert all(scored[i] >= 0.3 for i in range(300, 320)) and all(scored[i] < 0.3 for i in range(320, 340))
    assert scored[90] == scored[91] < 0.3


def test_corpus_drops_every_text_called_toxic(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "trained_network", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "score_texts", lambda docs, net, keep_text: docs.withColumn(
        "score", F.col("row.doc_id") / 10))
    docs = documents(spark, [(i, "text", "s", "r") for i in range(10)])
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()} == {0, 1, 2}


def test_each_text_is_sent_to_be_scored_once(spark, monkeypatch):
    sent = []

    def score(docs, net, keep_text):
        sent.append(docs.schema)
        return docs.withColumn("score", F.lit(0.1))

    monkeypatch.setattr(corpus_pipeline, "trained_network", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "score_texts", score)
    docs = documents(spark, [(1, "text", "s", "r")]).withColumn("score", F.lit("kept"))
    left = corpus_pipeline.drop_toxic(spark, docs, "")
    assert left.columns == docs.columns and left.collect() == docs.collect()
    assert "text" in sent[0].names and "text" not in sent[0]["row"].dataType.names


def test_main_text_keeps_the_article_only():
    html = ("<html><head><title>T &amp; U</title><script>var a='</p>';</script></head><body><header>Top</header>"
            "<nav><ul><li><a href=x>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies.</div>"
            "<article><h1>A  title</h1><p>First &lt;b&gt;\n line<p><b>Second</b><br>part<form>Mail</form></p>"
            "<p>Third.</p><section class='comments'><article>Nice!</article></section></article>"
            "<aside>More</aside><footer>&copy; me</footer></body></html>")
    assert pages.main_text(html) == "A title\n\nFirst <b> line\n\nSecond part\n\nThird."
    long = "word " * 60
    plain = f"<div><a>Home</a></div><div><a>News</a></div><div>{long}</div><div>short</div><div>{long}</div>"
    assert pages.main_text(plain) == f"{long.strip()}\n\nshort\n\n{long.strip()}"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p>") == ""


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_encoder_equals_the_tokenizer(name, spaces):
    texts = ["Plain words, here.", "", None, " lead and trail ", "two  spaces\n\n and\tthree   x", "a\n b \nc",
             "É ΟΔΟΣ don't <|endoftext|> 12,5", "x" * 3000, "nb sp　wide ́mark"]
    whole = Tokenizer.from_file(vocabulary(name))
    ids, sizes = WordEncoder(vocabulary(name), spaces).encode(texts)
    for own, text in zip(np.split(ids, np.cumsum(sizes)[:-1]), texts):
        assert own.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip_in_id_order(spark, tmp_dir):
    docs = documents(spark, [(i, prose(i, i % 40), "s", "r") for i in range(200, 0, -1)] + ODD)
    path = os.path.join(tmp_dir, "tokens")
    token_files.write_tokens(docs, path, vocabulary("word_bpe_49k.json"), False, 1)
    rows = token_files.with_checksums(token_files.read_tokens(spark, path)).orderBy("start").collect()
    assert len(rows) == 204 and rows[0].doc_id is None
    assert [r.start for r in rows] == np.append(0, np.cumsum([r.n_tokens for r in rows]))[:-1].tolist()
    assert [r.doc_id for r in rows[1:]] == sorted(r.doc_id for r in rows[1:])


def test_fullest_equals_trying_every_subset():
    rnd = random.Random(1)
    for _ in range(100):
        items = [rnd.randint(1, 30) for _ in range(8)]
        room = rnd.randint(5, 90)
        counts = {n: items.count(n) for n in items}
        taken = packing.fullest(counts, room)
        best = max(s for k in range(9) for c in combinations(items, k) if (s := sum(c)) <= room)
        assert sum(n * t for n, t in taken.items()) == best
        assert all(t <= counts[n] for n, t in taken.items())


def test_packing_places_every_id_once(spark):
    docs = documents(spark, [(i, prose(i, 5 + i * 7 % 900), "s", "r") for i in range(80)] + ODD)
    rows = packing.pack(docs.coalesce(2), vocabulary("byte_bpe_50k.json"), 0, 256).toPandas()
    assert len(set(rows.doc_id.dropna())) == 83
    for _, own in rows.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == np.append(0, np.cumsum(own.length))[:-1].tolist()
        assert own.length.sum() == own.doc_tokens.iloc[0]
    filled = rows.sort_values("offset").groupby("sequence_id")
    assert all(s.offset.tolist() == np.append(0, np.cumsum(s.length))[:-1].tolist() for _, s in filled)
    assert filled.length.sum().max() <= 256 and (filled.length.sum() < 256).sum() <= 2


def test_mix_reaches_its_targets_and_repeats(spark):
    rows = [(i, prose(i, 20 + i % 50), "abc"[i % 3], "r") for i in range(600)] + ODD
    first = mixing.choose_copies(mixing.sized(documents(spark, rows))).collect()
    again = mixing.choose_copies(mixing.sized(documents(spark, rows[::-1]))).collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == 604
    for source in "abc":
        own = [r for r in first if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert all(0 <= r.copies <= 2 for r in own)
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(
        1.5 * sum(r["size"] for r in first))


def test_similar_groups_equal_brute_force(spark):
    base = [prose(i, 120) for i in range(30)]
    rows = [(i, t, "s", "r") for i, t in enumerate(base)]
    for i in range(60):
        words = base[i % 6].split()
        words[i * 2 % 120] = "changed"
        rows.append((100 + i, " ".join(words), "s", "r"))
    rows += [(200, base[7], "s", "r"), (201, base[7].upper(), "s", "r"), (202, "too short", None, None),
             (203, "too short", None, None)] + ODD[:3]
    hashes = similar.WordHashes()
    sets = {r[0]: set(similar.shingles(r[1], hashes).tolist()) for r in rows}
    links = {a: {b for b, y in sets.items() if a != b and x and len(x & y) >= 0.8 * len(x | y)}
             for a, x in sets.items()}
    got = {r.doc_id: r for r in similar.similar_groups(documents(spark, rows)).collect()}
    assert {k: r.links for k, r in got.items()} == {k: len(v) for k, v in links.items()}
    for a, near in links.items():
        assert all(got[a].class_id == got[b].class_id for b in near)
        assert got[a].class_id in near | {a} or len(near) > 0


def test_few_texts_and_words_are_held_at_a_time(monkeypatch):
    monkeypatch.setattr(similar, "HELD_WORDS", 500)
    held, hashed = [], similar.shingles
    monkeypatch.setattr(similar, "shingles", lambda t, hashes: held.append(hashes) or hashed(t, hashes))
    texts = [None, "", *[" ".join(f"w{i}x{k}" for k in range(7)) for i in range(1000)]]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1002)), "text": texts})
    parts = []
    for part, sets in similar.shingled(iter([batch])):
        parts.append((part.num_rows, [len(s) for s in sets]))
        assert len(held[-1]) <= 500 + 7 * 256
    assert max(n for n, _ in parts) <= 256
    assert [n for _, sizes in parts for n in sizes] == [0, 0] + [3] * 1000


def test_blocks_compared_in_pairs_connect_what_the_whole_group_does():
    rng = np.random.default_rng(2)
    for chance in (0.02, 0.08, 1.0):
        linked = rng.random((40, 40)) < chance
        linked |= linked.T
        blocks, edges = np.array_split(np.arange(40), 4), []
        for a, b in combinations(range(4), 2):
            both = np.append(blocks[a], blocks[b])
            edges += similar.stars(both, linked[np.ix_(both, both)], 10)
        assert chance < 1 or len(edges) == 6
        for own in blocks:
            edges += similar.stars(own, linked[np.ix_(own, own)], 0)
        found = np.zeros((40, 40), bool)
        for i, r in edges:
            found[i, r] = found[r, i] = True
        assert (similar.roots(found) == similar.roots(linked)).all()


def test_merged_edges_lead_to_the_smallest_id():
    edges = pd.DataFrame([(b"e", b"d"), (b"d", b"c"), (b"b", b"c"), (b"x", b"y"), (b"e", b"c")],
                         columns=["a", "b"])
    got = similar.merged([edges, edges[:0], edges])
    assert set(zip(got.a, got.b)) == {(b"c", b"b"), (b"d", b"b"), (b"e", b"b"), (b"y", b"x")}
    counts = pd.DataFrame({"a": [b"c", b"c"], "b": None, "links": [2, 3]})
    got = similar.merged([counts, edges.assign(links=0)])
    assert got.links.sum() == 5 and len(got) == 5


def test_main_text_finds_a_story_beside_article_cards():
    story = [prose(i, 40) for i in range(4)]
    cards = "".join(f"<article><a href=x>Card {i}</a></article>" for i in range(3))
    html = f"<body>{cards}<div>{''.join(f'<p>{p}</p>' for p in story)}</div></body>"
    assert pages.main_text(html) == "\n\n".join(story)


def test_main_text_ignores_furniture_names_around_the_article():
    article = "<article class='has-sidebar'><p>One line.</p><p>Another.</p></article>"
    html = (f"<html class='no-menu'><body class='no-sidebar'><div class='header-fixed'>{article}"
            "<div class='sidebar'>More</div></div></body></html>")
    assert pages.main_text(html) == "One line.\n\nAnother."
    assert pages.main_text(f"<div class='has-sidebar'><p>{prose(1)}</p></div>") == prose(1)


def test_repeated_passage_stays_in_the_first_document_only(spark):
    passage = prose(1, 80)
    rows = [(i, f"own line {i}\n{passage}\nlast line {i}", "s", "r") for i in range(5)]
    rows += [(7, "short shared line", "s", "r"), (8, "short shared line", "s", "r")] + ODD
    left = {r.row.doc_id: r.text for r in lines.remove_repeated_chunks(documents(spark, rows)).collect()}
    assert left[0] == rows[0][1] and left[3] == "own line 3\nlast line 3"
    assert left[7] == left[8] == "short shared line"
    assert left[90] is None and left[91] == "" and left[92] == " \n "


def test_only_repeated_chunks_are_stored(spark, monkeypatch):
    stored = []

    def store(df, label):
        stored.append(lines_persisted(df, label))
        return stored[-1]

    lines_persisted = lines.persisted
    monkeypatch.setattr(lines, "persisted", store)
    rows = [(i, "\n".join(prose(100 * i + k, 20) for k in range(20)), "s", "r") for i in range(5)]
    assert lines.remove_repeated_chunks(documents(spark, rows)).where("removed_chunks > 0").count() == 0
    assert sum(df.count() for df in stored) == 0


def test_lines_give_the_text_back_and_short_ones_are_looked_at_once(spark):
    texts = ["One, two.\n\nThree", "ends.", ".", "", "a\r\nb\r", "add dogs " * 30 + "end", "字" * 300 + "、字"]
    found = documents(spark, [(i, t, "s", "r") for i, t in enumerate(texts)]).select(
        "doc_id", "text", lines.lines_of(F.col("text")).alias("lines"))
    by_id = {r.doc_id: r.lines for r in found.collect()}
    assert ["".join(by_id[i]) for i in range(len(texts))] == texts
    assert by_id[0] == ["One,", " two.\n\n", "Three"] and by_id[1] == ["ends.", ""] and by_id[3] == [""]
    assert len(by_id[5]) > 10 and len(by_id[6]) == 2
    assert "flatten(transform(flatten(" not in found._jdf.queryExecution().analyzed().toString()


def test_repeated_passage_inside_paragraphs_and_over_short_lines(spark):
    passage = ". ".join(prose(i, 12).capitalize() for i in range(20, 26)) + "."
    short = "\n".join(prose(i, 14) for i in range(30, 34))
    words = " ".join(random.Random(5).choices(["a", "so", "it", "we", "go", "is", "he"], k=80))
    rows = [(i, f"{prose(i + 40, 30)}. {passage} {prose(i + 50, 30)}.", "s", "r") for i in range(3)]
    rows += [(i, f"{prose(i + 40, 5)}\n{short}\n{prose(i + 50, 5)}", "s", "r") for i in range(3, 6)]
    rows += [(i, f"{prose(i + 40, 5)}\n{words}\n{prose(i + 50, 5)}", "s", "r") for i in range(6, 9)]
    left = {r.row.doc_id: r.text for r in lines.remove_repeated_chunks(documents(spark, rows)).collect()}
    assert [left[i] for i in (0, 3, 6)] == [rows[i][1] for i in (0, 3, 6)]
    assert left[2] == f"{prose(42, 30)}. {prose(52, 30)}."
    assert left[5] == f"{prose(45, 5)}\n{prose(55, 5)}" and left[8] == f"{prose(48, 5)}\n{prose(58, 5)}"


def vectors(spark, n, whole):
    rng = np.random.default_rng(3)
    x = np.rint(rng.normal(size=(n, 6)) * 4) if whole else rng.normal(size=(n, 12))
    x[1::50] = x[0]
    return x, spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<double>")


def test_exact_search_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 400)
    x, table = vectors(spark, 1500, True)
    want = set()
    for q in range(0, 1500, 100):
        score = x @ x[q]
        near = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        want |= {(q, k + 1, i, score[i]) for k, i in enumerate(near)}
    got = exact_search.top_products(table.union(table.limit(3)), F.col("id") % 100 == 0, 10).collect()
    assert {tuple(r) for r in got} == want


def test_group_of_trees_returns_only_the_best_of_all():
    rng = np.random.default_rng(4)
    for largest in (9, 1 << 20):  # exact in single precision, and beyond it
        x = rng.integers(-largest, largest, (900, 5)).astype(float)
        x[100:500] = x[7]
        ids = rng.permutation(900)
        trees = pd.DataFrame([exact_search.build(ids[i::3], x[i::3]) for i in range(3)])
        got = exact_search.search_group(trees, ids[:120], x[:120], 10)
        want = []
        for own, q in zip(ids[:120], x[:120]):
            score = x @ q
            want += [(own, ids[i], score[i]) for i in np.lexsort((ids, -score)) if ids[i] != own][:10]
        assert sorted(got.itertuples(index=False, name=None)) == sorted(want)


def test_graph_search_recall(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 1500)
    x, table = vectors(spark, 3000, False)
    got = graph_search.nearest(table, F.col("id") % 20 == 0, 20, beam=128).collect()
    found = {(r.query_id, round(r.score, 9)) for r in got}
    want = {(q, round(s, 9)) for q in range(0, 3000, 20)
            for s in np.sort(np.delete(x @ x[q], q))[::-1][:20]}
    assert len(got) == 150 * 20 and len(found & want) >= 0.9 * len(want)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert similar.similar_groups(none).count() == 0
    assert lines.remove_repeated_chunks(none).count() == 0
    assert mixing.choose_copies(mixing.sized(none)).count() == 0
    assert packing.pack(none, vocabulary("byte_bpe_50k.json"), 0).count() == 0
    no_vectors = spark.createDataFrame([], "id long, x array<double>")
    assert exact_search.top_products(no_vectors, F.col("id") >= 0, 3).count() == 0
    assert graph_search.nearest(no_vectors, F.col("id") >= 0, 3).count() == 0
    assert pages.extract(spark.createDataFrame([], "page_id long, html string")).count() == 0
    weights, bias = quality.fit([], np.array([]))
    assert quality.score_texts(none, weights, bias).count() == 0
    assert toxicity.score_texts(none, toxicity.fit([], np.array([]))).count() == 0
