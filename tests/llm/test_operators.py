"""The training-data operators on small built tables, against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (chat_templates, components, decontamination, html_content, labelled, near_duplicates,
                        packing, quality, queries, repeated_passages, toxicity, url_rules, vector_search)
from quarry.llm.words import hash_words, text_buffer

WORDS = [f"w{i}" for i in range(400)]
EXTRA = "doc_id long, text string, lang string, source string, shard int, size int, band string"


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def table(spark, rows):
    """Documents with odd rows and columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 1, 2, "x") for i, t in rows], EXTRA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared, long = prose(rng, 50), prose(rng, 3000)
    rows = [(i, prose(rng, rng.randint(1, 120))) for i in range(40)]
    rows += [(50 + i, f"{prose(rng, 20)} {shared} {prose(rng, 15)}") for i in range(6)]
    rows += [(60, long), (61, long.replace("w7 ", "changed ", 3)), (62, long), (63, None), (64, ""), (65, " \n "),
             (66, "same " * 90), (67, "naïve Ünïcode\u00a0word"), (68, " ".join(shared.split()[:35]))]
    return rows


def test_repeated_passages_match_brute_force(spark, texts):
    window, count, words = 35, Counter(), {}
    for i, text in texts:
        words[i] = re.findall("[^\x20\x09-\x0D]+", text or "")
        count.update(tuple(words[i][k:k + window]) for k in range(len(words[i]) - window + 1))
    want = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if count[tuple(w[k:k + window])] > 1:
                gone.update(range(k, k + window))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = repeated_passages.remove_repeated_passages(table(spark, texts), "lang", respace=True)
    assert got.columns == ["doc_id", "lang", "n_words", "n_removed", "text"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == want
    untouched = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(table(spark, texts)).collect()}
    assert untouched[65] == " \n " and untouched[63] is None


def test_long_texts_without_a_repeat_stay_whole(spark):
    rows = [(i, " ".join(f"only{i}x{k}" for k in range(60))) for i in range(5)]
    got = repeated_passages.remove_repeated_passages(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == [(i, 60, 0, t) for i, t in rows]


def test_automata_find_every_occurrence_of_a_passage():
    passage = " ".join(WORDS[:40])
    rows = pa.array([f"x {passage} y {passage}", None, passage, " ".join(WORDS[:34])])
    words = repeated_passages._shard_words(rows)
    # Only the first occurrence is known to recur; the matches give the others.
    gone = repeated_passages._covered_words(words, np.arange(1, 7), 35)
    assert gone.tolist() == [False] + [True] * 40 + [False] + [True] * 40 + [True] * 40 + [False] * 34


def test_benchmark_passages_match_brute_force(spark, texts):
    items = [(1, " ".join(texts[42][1].split()[25:45]).upper()), (2, "w1"), (3, None), (4, "w1"), (5, "??"),
             (6, "naïve ÜnïCode")]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, text in items:
        w = find(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    want = {}
    for i, text in texts:
        w, hit, found = find(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if some := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= some
        want[i] = (len(w), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_passages(table(spark, texts), bench)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    assert {r.n_hit for r in decontamination.find_benchmark_passages(table(spark, texts), bench.limit(0)).collect()} == {0}


def test_linked_texts_are_never_gathered_on_the_driver(spark, monkeypatch):
    plans = []

    def materialize(frame):
        stored = frame.checkpoint(eager=True)
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return stored
    monkeypatch.setattr(components, "materialize", materialize)
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)], "a long, b long")
    assert {r.component for r in components.connected_components(links).collect()} == {1}
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)


def test_few_links_are_kept_in_few_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    links = session.range(1, 30).selectExpr("id AS a", "id + 1 AS b")
    found = components.connected_components(links)
    assert found.rdd.getNumPartitions() <= components.LEAST_TASKS
    assert {(r.id, r.component) for r in found.collect()} == {(i, 1) for i in range(1, 31)}


def test_near_duplicates_are_grouped(spark):
    rng = random.Random(5)
    base = prose(rng, 300).split()
    rows = [(i, prose(rng, 80)) for i in range(20)] + [(100, " ".join(base))]
    for i in range(1, 8):  # two changed words of 300 leave well over 0.8 of the shingles
        edited = list(base)
        for at in rng.sample(range(300), 2):
            edited[at] = f"edit{i}"
        rows.append((100 + i, " ".join(edited)))
    rows += [(200, "Short text"), (201, "short, TEXT!"), (202, "short texts"), (203, None), (204, ""), (205, None),
             (206, " ".join(base[:150] + prose(rng, 150).split()))]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, rows)).collect()}
    want = {i: i for i, _ in rows} | {100 + i: 100 for i in range(8)} | {201: 200}
    assert got == want


def test_near_duplicates_among_longer_texts_with_the_same_passage(spark, monkeypatch):
    rng = random.Random(11)
    passage = prose(rng, 200)
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    rows = [(i, f"{passage} {own(i, 10)}") for i in range(300)]
    rows += [(1000 + i, f"{passage} {own(1000 + i, 2)}") for i in range(2)]
    want = {i: i for i, _ in rows} | {1001: 1000}
    for texts in (near_duplicates.BLOCK_TEXTS, 100):  # in one block and in many
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", texts)
        # Four single draws put nearly all texts in the same buckets.
        got = near_duplicates.near_duplicate_groups(table(spark, rows), bands=4, rows=1).collect()
        assert {r.doc_id: r.group_id for r in got} == want


def test_crowded_neighbourhoods_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Texts around one of three passages, with few or many words of their own, alone or in families."""
    rng = random.Random(17)
    passages = [prose(rng, 150) for _ in range(2)]
    passages.append(" ".join(passages[0].split()[:120] + prose(rng, 30).split()))
    rows = []
    for family in range(110):
        passage, own = rng.choice(passages), [f"f{family}x{k}" for k in range(rng.choice((0, 5, 12, 20, 30, 45, 90)))]
        for member in range(rng.choice((1, 1, 2, 7))):
            edited = [w if rng.random() < 0.97 else f"{w}m{member}" for w in own]
            cut = rng.choice((0, 0, 10, 25))
            rows.append((len(rows), " ".join(passage.split()[cut:] + edited)))
    frame, want = table(spark, rows), {i: i for i, _ in rows}
    idf = near_duplicates.shingle_idf(frame)
    bags = []
    for _, text in rows:
        _, shingle, count = near_duplicates._bag(hash_words(*text_buffer(pa.array([text]))), 5)
        bags.append(dict(zip(shingle.tolist(), count * idf[near_duplicates._slots(shingle)].astype(float))))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            shared = sum(min(w, b[s]) for s, w in a.items() if s in b)
            if shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared) and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = {k: low if g == high else g for k, g in want.items()}
    assert 20 < len(set(want.values())) < len(rows) - 20
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40)
    for common in (3, 12, 10**6):
        monkeypatch.setattr(near_duplicates, "COMMON", common)
        got = near_duplicates.near_duplicate_groups(frame, bands=48, rows=1).collect()
        assert {r.doc_id: r.group_id for r in got} == want


def test_packing_fills_sequences_without_conflicts(spark, texts):
    rows = table(spark, texts)
    layout = packing.pack_documents(rows, capacity=700).collect()
    documents = {r.doc_id: r for r in rows.collect()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in layout:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append((r.start, r.start + r.length))
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in parts])
        assert ends[-1] <= 700 and [r.offset for r in parts] == [0, *ends[:-1]]
        assert len({documents[r.doc_id].source for r in parts}) == len(parts)
        assert len({documents[r.doc_id].text for r in parts}) == len(parts)
    for i, document in documents.items():
        spans = sorted(pieces.get(i, []))
        assert sum(b - a for a, b in spans) == len((document.text or "").encode())
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_near_duplicates_are_packed_apart(spark, tmp_path):
    base = prose(random.Random(3), 200)
    rows = [(i, f"{base} edit{i}", "en", f"s{i}", 1) for i in range(4)] + [(4 + i, "?!", "en", f"s{i + 4}", 2) for i in range(2)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    sequence = {r.doc_id: r.sequence_id for r in queries.packed_sequences(spark, str(tmp_path)).collect()}
    assert len({sequence[i] for i in range(4)}) == 4 and sequence[4] != sequence[5]


def test_best_fit_takes_the_tightest_bin_without_conflict():
    none = np.array([-1] * 4)
    bins = packing.best_fit(np.array([6, 7, 3, 4]), none, none, 10)
    assert bins[2] == bins[1] and bins[3] == bins[0]
    bins = packing.best_fit(np.array([6, 7, 3, 4]), np.array([-1, 0, 0, -1]), none, 10)
    assert bins[2] != bins[1]


def test_vector_search_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)))]
    rows += [(2000 + i, rows[0][1]) for i in range(30)]  # ties
    rows += [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] * 16), (3400, [1.0, 2.0])]
    got = defaultdict(list)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in vector_search.nearest_vectors(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    valid = [(i, np.array(v)) for i, v in rows[:1530]]
    hits = total = 0
    for i, q in valid:
        if i % 100 == 0:
            best = sorted((float(np.sqrt(((v - q) ** 2).sum())), j) for j, v in valid if j != i)[:10]
            hits += len({j for _, j in best} & {j for j, _ in got[i]})
            total += 10
    assert set(got) == {i for i, _ in valid if i % 100 == 0}
    assert hits >= 0.9 * total
    assert [j for j, _ in got[0]] == list(range(2000, 2010))


def test_repeated_vectors_count_once(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))]
    search = lambda rows: sorted(vector_search.nearest_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, share=1.0).collect())
    once = search(rows)
    assert len(once) == 30 and search(rows + rows + rows[:50]) == once
    low, high = [-9.0] * 8, [9.0] * 8
    assert search([(7, high), *rows[8:], (7, low)]) == search([(7, low), *rows[8:]])  # two vectors for one id


def test_chat_template_round_trip():
    rng = random.Random(2)
    # Made-up turns that try to forge control strings.
    bits = [*chat_templates.CONTROLS, "\\", "<", "/s>", "[", "INST]", "a", "\n", "é", "{{ m.text }}"]
    render, escapes = chat_templates.compile_template(), chat_templates.Escapes(chat_templates.CONTROLS)
    for _ in range(2000):
        said = [(rng.choice(["user", "assistant", "system", "", "[INST]"]), "".join(rng.choices(bits, k=rng.randint(0, 8))))
                for _ in range(rng.randint(0, 5))]
        text, learnt = render([{"role": r, "text": t} for r, t in said])
        assert chat_templates.read_turns(text) == said
        assert [escapes.drop(text[a:b]) for a, b in learnt] == [t for r, t in said if r == "assistant"]


def test_templates_fold_constants_and_reject_what_they_do_not_know():
    tree = chat_templates.fold_constants(
        chat_templates.parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}no{% elif not 'x' %}no{% else %}d{% endif %}"), str)
    assert tree == chat_templates.Node("text", ("abcd",))
    for bad in ("{{ m.__class__.x }}", "{% import os %}", "{% if a %}", "{{ open('x') }}", "{{ a | upper }}"):
        with pytest.raises(chat_templates.TemplateError):
            chat_templates.compile_template(bad)


def test_url_rules(spark):
    rule = url_rules.Rule
    rules = [rule("org/", "allow"), rule("example.org/es/", "block"), rule("example.org/en/1", "block"),
             rule("spam", "block", word=True)]
    urls = {1: ("http://A.Example.ORG/es/1", "example.org/es/", "block"), 2: ("https://example.org/en/19?x", "example.org/en/1", "block"),
            3: ("x://notexample.org/es/", "org/", "allow"), 4: ("http://org?a/", None, "allow"), 5: (None, None, "allow"),
            6: ("http://spam-farm.net/", None, "block"), 7: ("http://spammer.net/org/", None, "allow"), 8: ("org/", None, "allow"),
            9: ("http://example.org/ES/", "org/", "allow"), 10: ("", None, "allow")}
    frame = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(frame, rules).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}


def test_main_text(spark):
    rng = random.Random(4)
    page = lambda i: (i, f"http://x/{i}", "<html><head><title>t</title><script>'</p>'</script></head><body><nav><ul>"
                      + "".join(f"<li><a href='/{k}'>{prose(rng, 2)}</a></li>" for k in range(5)) + "</ul></nav><article><h1>"
                      f"Head {i} &amp; more</h1><p><b>{prose(rng, 40)}</b>.\n  End<p>{prose(rng, 60)}</p></article>"
                      f"<footer>{prose(rng, 6)}</footer></body></html>")
    rows = [page(i) for i in range(40)]
    odd = [(100, None, None), (101, "u", ""), (102, "u", "<p"), (103, "u", "<div>" * 400)]
    frame = spark.createDataFrame(rows + odd, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_content.extract_main_text(frame, html_content.train_extractor(frame)).collect()}
    for i, _, source in rows:
        body = re.search("<article>(.*)</article>", source, re.DOTALL)[1].replace("&amp;", "&")
        assert got[i] == " ".join(re.sub("<[^>]*>", lambda m: "" if m[0] in ("<b>", "</b>") else " ", body).split())
    assert got[100] == got[101] == got[103] == ""


def test_main_text_without_marked_articles(spark):
    rng = random.Random(8)
    menu = "<ul>" + "".join(f"<li><a href='/{k}'>{prose(rng, 2)}</a></li>" for k in range(5)) + "</ul>"
    bodies = {i: [prose(rng, 40), prose(rng, 60)] for i in range(30)}
    # Stray quotes in tags and an inline advert are no text.
    rows = [(i, "u", f"<body><nav>{menu}</nav><main><p data-t=it's>{a} <span class='ad'>BUY <span>IT</span> NOW</span></p><p>{b}</p></main>"
                     f"<footer>{prose(rng, 5)}</footer></body>") for i, (a, b) in bodies.items()]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_content.extract_main_text(frame, html_content.train_extractor(frame)).collect()}
    assert got == {i: " ".join(b) for i, b in bodies.items()}


def test_decoding_never_returns_into_a_cut_part():
    keep = html_content.decode([-1, 0, 1, 2, 3], [-5.0, 4.0, -3.0, 1.0, 1.0])
    assert keep == [False, True, True, True, True] or keep == [False, True, False, False, False]


def test_toxicity_learns_words_and_folds_disguises(spark):
    rng = random.Random(6)
    # Made-up insults stand for the toxic words.
    rows = [(i, prose(rng, 60) + (f" {rng.choice(['blorgface', 'snivelwit'])} {prose(rng, 20)}" if i % 4 == 0 else ""),
             int(i % 4 == 0)) for i in range(400)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    lexicon = toxicity.learn_lexicon(sample, exceptions=["blorgface museum"])
    tests = {1: "You Bl0rgf4ce!", 2: "you ѕnіvelwit", 3: "the blorgface museum is open", 4: None, 5: "", 6: prose(rng, 50)}
    frame = spark.createDataFrame(list(tests.items()), "doc_id long, text string")
    got = {r.doc_id: r.toxicity >= 0.5 for r in toxicity.score_toxicity(frame, lexicon).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}


def test_exception_phrases_are_learnt_from_clean_texts(spark):
    rng = random.Random(7)
    # A made-up insult that is harmless as a part of a museum's name.
    extra = lambda i: "snivelwit museum" if i % 50 == 0 else "snivelwit" if i % 4 == 1 else ""
    rows = [(i, f"{prose(rng, 30)} {extra(i)} {prose(rng, 20)}") for i in range(400)]
    sample = spark.createDataFrame([(i, t, int("snivelwit" in t and "museum" not in t)) for i, t in rows],
                                   "doc_id long, text string, label int")
    lexicon = toxicity.learn_lexicon(sample)
    assert toxicity.fold("snivelwit museum").strip() in lexicon.exceptions
    frame = spark.createDataFrame([(1, "the snivelwit museum"), (2, "you snivelwit")], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(frame, lexicon).collect()}
    assert score[1] < 0.5 <= score[2]


@pytest.mark.parametrize("label, cut", [("toxic", 0.5), ("quality", 0.3)])
def test_held_out_accuracy(spark, sf001, label, cut):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    sample = labelled.training_sample(documents, labels, label)
    assert sample.where(labelled.held_out()).count() == 0
    if label == "toxic":
        scores = toxicity.score_toxicity(documents, toxicity.learn_lexicon(sample)).withColumnRenamed("toxicity", "score")
    else:
        scores = quality.score_quality(documents, quality.train_quality(sample))
    rows = scores.join(labels, "doc_id").where(labelled.held_out()).select("score", label).collect()
    right = [(r.score >= cut) == bool(r[label]) for r in rows]
    assert len(right) > 50 and np.mean(right) >= 0.93


def test_quality_training_is_bounded_in_bytes(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 200) if i % 2 else "spam! " * 200, i % 2) for i in range(40)] + [(90, None, 0), (91, "", 1)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    order = [r.doc_id for r in sample.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").collect()]
    size = {i: len((t or "").encode()) for i, t, _ in rows}
    limit, chosen, used = 9_000, [], 0
    for i in order:
        if used < limit:
            chosen.append(i)
        used += size[i]
    assert 2 < len(chosen) < len(rows)
    bounded = quality.train_quality(sample, max_bytes=limit)
    direct = quality.train_quality(sample.where(F.col("doc_id").isin(chosen)))
    assert (bounded.weights == direct.weights).all() and bounded.offset == direct.offset
    assert (bounded.weights != quality.train_quality(sample).weights).any()


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    lexicon = toxicity.learn_lexicon(none.select("doc_id", "text", F.lit(1).alias("label")))
    assert toxicity.score_toxicity(none, lexicon).count() == 0
    model = quality.train_quality(none.select("doc_id", "text", F.lit(1).alias("label")))
    assert quality.score_quality(none, model).count() == 0
    pages = none.select(F.col("doc_id").alias("page_id"), F.lit("").alias("url"), F.col("text").alias("html"))
    assert html_content.extract_main_text(pages, html_content.train_extractor(pages)).count() == 0
    assert url_rules.judge_urls(pages, [url_rules.Rule("org/", "allow")]).count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert vector_search.nearest_vectors(vectors, F.lit(True)).count() == 0
    turns = none.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("").alias("role"), "text")
    assert chat_templates.format_conversations(turns).count() == 0


def test_conversation_digests(spark):
    from quarry.llm.queries import conversation_digests
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", None), (2, 0, None, "x"), (2, 1, "assistant", None)]
    got = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb</s>\n").hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (2, 5)
    assert got[2].loss_sha256 == hashlib.sha256(b"").hexdigest()
