"""Corpus operators on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from loomkg.llm import (
    byte_bpe,
    exact_dedup,
    html_examples,
    html_text,
    language_model,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
)
from loomkg.session import work_path

SCHEMA = "doc_id bigint, text string, source string, digest string, keep_id int, words string"
RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choices("abcdeghiklmnorst", k=RNG.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    """Invented sentences of ``n`` words."""
    return " ".join(RNG.choices(VOCABULARY, k=n)).capitalize() + "."


BASE = prose(200)
PASSAGE = "\n".join(prose(20) for _ in range(4))
TEXTS = {
    1: BASE,
    2: BASE.upper(),
    3: BASE.replace(BASE.split()[90], "otherwise", 1),
    4: None,
    5: "",
    6: " \n\t ",
    7: "short text",
    8: f"{prose(60)}\n{PASSAGE}\n{prose(60)}",
    9: f"{prose(70)}\n{PASSAGE}\n\n{prose(30)}\nAll rights reserved. Licensed under CC BY-NC 4.0.",
    10: "ÀB ÉÉ K straße \U0001f600 á",
    11: "same " * 300,
    12: prose(30_000),
    13: "\n".join([prose(30)] * 6),
    14: "###".join(prose(100).split()),
    15: "x" * 5000,
}


@pytest.fixture(scope="module")
def docs(spark):
    """Every kind of text, a repeated row, a null id, and extra columns whose names the operators use themselves."""
    rows = [(i, t, f"s{i % 3}", "a", 1, "b") for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "text without an id", None, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_exact_copies_keep_the_largest_id(spark, docs, none):
    index = exact_dedup.DigestIndex(spark, work_path(spark, "test-index"), buckets=4)
    got = exact_dedup.deduplicate(docs, index).collect()
    assert len(got) == docs.count()
    by_id = {r.doc_id: r for r in got}
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept) == (2, 3, False)
    assert by_id[2].kept and by_id[5].keep_id == 5 and by_id[4].keep_id == 5
    for i, text in TEXTS.items():
        assert by_id[i].text_sha256 == hashlib.sha256(ascii_lower(text).encode()).hexdigest()
    before = index.rows().count()
    again = exact_dedup.deduplicate(docs.where("doc_id = 1"), index).first()
    assert again.keep_id == 2 and not again.kept and index.rows().count() == before
    assert exact_dedup.deduplicate(none, index).isEmpty()


def test_license_places(docs, none):
    got = {r.doc_id: r for r in license_scan.license_report(docs).collect()}
    r = got[9]
    words = [w for w in re.split(license_scan.NOT_WORD, ascii_lower(TEXTS[9])) if w]
    assert (r.n_words, r.n_base, r.base_labels, r.score) == (len(words), 2, "cc-by,reserved", 1.0)
    assert r.first_word == words.index("rights") - 1 and r.last_word == len(words) - 5
    assert (got[4].n_words, got[4].n_base, got[4].first_word, got[4].labels) == (0, 0, None, "")
    assert license_scan.license_report(none).isEmpty()


def test_license_notice_with_changed_words(spark):
    notice = "Permission is hereby granted, free of all charge, to any person obtaining a copy of this software"
    got = license_scan.license_report(spark.createDataFrame([(1, f"{prose(9)} {notice}")], "doc_id int, text string")).first()
    assert got.labels == "mit" and got.n_base == 0 and 0.5 < got.score < 1
    notice = "you may not use this work except in compliance with the license"  # "file" in the original
    assert license_scan.license_report(spark.createDataFrame([(1, notice)], "doc_id int, text string")).first().labels == "apache"


def test_byte_bpe_equals_tiktoken_and_decodes(docs, none):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(got) == docs.count()
    for r in got:
        text = TEXTS.get(r.doc_id, "text without an id") or ""
        assert r.ids == known.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert byte_bpe.encode_texts(none, ranks).isEmpty()
    spaced = [" it's  a   b", "c \n\n  d", "d\te\n", "\x00f 's ,g  ", " 's h's i ", "j\u00a0 k \u2003l"]
    table = docs.sparkSession.createDataFrame(list(enumerate(spaced)), "doc_id int, text string")
    assert {r.doc_id: r.ids for r in byte_bpe.encode_texts(table, ranks).collect()} == {i: known.encode_ordinary(t) for i, t in enumerate(spaced)}


def test_short_words_are_merged_like_long_ones():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(5)
    words = {bytes(rng.choices(b"aabest \xc3\xa9.", k=rng.randint(1, 40))) for _ in range(3000)} | {bytes(rng.choices(range(256), k=9)) for _ in range(500)}
    known = byte_bpe.merge_words(words, ranks)
    got = byte_bpe.word_ids(words, ranks, byte_bpe.Pairs(ranks))
    assert {w: np.frombuffer(ids, np.int32).tolist() for w, ids in got.items()} == known


def test_links_of_a_large_group_are_as_many_as_its_nodes(spark):
    """Each of 2,000 nodes is linked to 40 others, which batches of links must not keep one by one."""
    links = spark.range(2000).selectExpr("explode(sequence(0L, 39L)) as a", "id + 40 as b")
    got = near_duplicates.connecting_links(links.repartition(16))
    assert got.count() == 2039
    assert near_duplicates.connected_components(got).select("component", "size").distinct().collect() == [(0, 2040)]


def test_texts_that_lose_nothing_are_not_shuffled(spark, tmp_path):
    passage = "\n".join(prose(20) for _ in range(4))
    rows = [(i, f"{prose(20)}\n{passage}" if i < 2 else prose(2000)) for i in range(200)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "docs"))
    table = spark.read.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = line_dedup.remove_repeated_lines(table)
        assert left.count() == 200 and left.where("doc_id = 1").first().text == rows[1][1].split("\n")[0]
        whole = left._jdf.queryExecution().optimizedPlan().children().apply(1).toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "strategy=broadcast" in whole and "removed" not in whole


def test_repeated_passages_go_from_later_documents(docs, none):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[8].text == TEXTS[8]
    assert got[9].text == TEXTS[9].replace(PASSAGE + "\n", "")
    assert got[13].text == "\n".join(TEXTS[13].split("\n")[:1])
    assert got[4].text is None and got[6].text == TEXTS[6] and got[None].text == "text without an id"
    assert got[1].digest == "a" and line_dedup.remove_repeated_lines(none).isEmpty()


def test_quality_measures_and_verdicts(docs, none):
    for r in quality_rules.judge_quality(docs).collect():
        text = TEXTS.get(r.doc_id, "text without an id") or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        want = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(none).isEmpty()


def test_rules_and_classifier_part_clean_from_junk(spark):
    """Made-up prose, and the same with symbols, capitals or repeated words."""
    junk = [lambda t: t.replace(" ", "### "), lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w for w in t.split()[:40] for _ in range(5))]
    rows = [(i, junk[i % 3](prose(150)) if i % 5 == 0 else prose(150), int(i % 5 != 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    good = {i for i, _, q in rows if q}
    assert {r.doc_id for r in quality_rules.keep_fit_documents(table).collect()} == good
    scored = quality_classifier.classify_quality(table.drop("quality"), table.select("doc_id", "quality")).where("held_out").collect()
    assert {r.doc_id for r in scored} == {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == (r.doc_id in good) for r in scored) >= 0.97 * len(scored)


def test_classifier_without_labels(docs, none, spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    got = quality_classifier.classify_quality(docs, labels).collect()
    assert len(got) == docs.count() and all(r.score == 0.5 for r in got)
    assert quality_classifier.classify_quality(none, labels).isEmpty()


def test_main_text():
    model = html_text.PageModel(html_examples.LABELLED_PAGES)
    page = '<body><nav><a href="/">Home</a></nav><article><h1>Tea &amp; milk</h1><p>One  two<br>three<p>Four <b>five</b></article><footer>Imprint</footer><script>"<p>no</p>"'
    assert model.main_text(page) == "Tea & milk\nOne two three\nFour five"
    assert model.main_text(None) == model.main_text("") == model.main_text("<") == ""
    assert model.main_text(f"<article><p>{BASE}</p><div><div><p>deep") == f"{BASE}\ndeep"
    assert isinstance(model.main_text("<article>" + "<div>" * 5000 + "deep"), str)  # far from the article, it may be anything


def test_main_text_outside_of_blocks():
    """Made-up fragments, plain text and an old page with its text directly in the body."""
    model = html_text.PageModel(html_examples.LABELLED_PAGES)
    assert model.main_text("short text") == "short text"
    assert model.main_text(BASE) == BASE
    assert model.main_text(f"<b>Tea</b> and <i>milk</i>, {BASE}") == f"Tea and milk, {BASE}"
    page = f'<html><body><div class="nav"><a href="/">Home</a> <a href="/b">Books</a></div>{BASE}<br><br>{PASSAGE}</body></html>'
    assert model.main_text(page) == " ".join(f"{BASE} {PASSAGE}".split())
    article = f'<a href="#a">Skip</a><nav><a href="/">Home</a></nav><article><p>{BASE}</p></article>'
    assert model.main_text(article) == BASE


def test_page_marginals_equal_enumeration():
    """Sum-product against adding up the probability of every labelling of a small page."""
    model = html_text.PageModel(html_examples.LABELLED_PAGES)
    page = html_text.Page("<div class=menu><p>one</p><ul><li>two</ul></div><article><p>three</article>")
    n, total, main = len(page.tag), 0.0, np.zeros(len(page.tag))
    odds = [sum(model.odds.get(f, 0.0) for f in features) for features in page.features()]
    for code in range(0, 2**n, 2):
        label = [code >> i & 1 for i in range(n)]
        p = math.exp(sum(o for o, y in zip(odds[1:], label[1:]) if y)) * math.prod(model.steps[label[page.parent[i]]][label[i]] for i in range(1, n))
        total += p
        main += p * np.array(label)
    assert np.allclose(model.marginals(page), main / total, atol=1e-9)


def test_every_word_is_packed_once_without_conflicts(docs, none):
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), capacity=256).collect()
    size, sources, places = Counter(), {}, {}
    for r in rows:
        size[r.sequence] += r.n_words + 1
        assert (r.doc_id % 3) not in sources.setdefault(r.sequence, set())
        sources[r.sequence].add(r.doc_id % 3)
        places.setdefault(r.doc_id, []).extend(range(r.first_word, r.first_word + r.n_words))
    assert max(size.values()) <= 256
    assert {i: sorted(p) for i, p in places.items()} == {i: list(range(len(t.encode().split()))) for i, t in TEXTS.items() if t and t.split()}
    assert packing.pack_documents(none).isEmpty()


def test_sources_in_input_order_share_sequences(spark):
    """Made-up texts written source by source fill sequences as well as mixed ones."""
    texts = [(i, f"{i} " + "word " * 62, f"source {i // 5000}") for i in range(20_000)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, source string").coalesce(1)
    # Four texts fill a sequence, one of each source.
    assert packing.pack_documents(table, capacity=256).select("sequence").distinct().count() < 5500


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([(7, 1), (6, 2), (3, 4), (3, 1), (4, 8)], 10) == [0, 1, 0, 2, 1]


def test_language_model_counts_and_normalisation(docs, none):
    got = language_model.score_texts(docs.where("doc_id is not null")).collect()
    texts = [*TEXTS.items(), (1, TEXTS[1])]
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t in texts]
    count = Counter(w for i, ws in tokens if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    n, v = sum(count.values()), len(count)
    want = {i: (len(ws), sum(count[w] > 0 for w in ws), n, sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)) for i, ws in tokens}
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3]) and r.score < 0
    pairs = np.zeros((2, 80, 80))
    pairs[:, language_model.START, [5, 70]] = 3, 1
    far, near, norm = language_model.train_log_bilinear(pairs, steps=5)
    assert np.allclose((10.0 ** (far[:, None] + near[None] - norm[:, :, None])).sum(2), 1, atol=1e-4)
    assert language_model.score_texts(none).isEmpty()


def test_language_model_tells_less_frequent_words_apart(spark):
    """Made-up texts of 200 equally frequent words with one ending, each followed by its partner."""
    words = [f"{a}{b}ing" for a in "bcdfghklmnprst" for b in "aeiouybcdfghklm"][:200]
    texts = [(i, " ".join(w for k in RNG.choices(range(0, 200, 2), k=50) for w in words[k : k + 2])) for i in range(300)]
    got = language_model.score_texts(spark.createDataFrame(texts, "doc_id bigint, text string")).where("held_out").collect()
    # Only every second word is open: one of 100.
    assert sum(r.score for r in got) / sum(r.n_tokens for r in got) > -1.3
    assert language_model.own_classes(10**9) > language_model.own_classes(10**8) > language_model.own_classes(1)


def test_near_duplicates_equal_all_pairs(spark, docs, none):
    """Made-up groups of near copies, one too large for a leaf, against a comparison of all pairs."""
    texts = {i: t for i, t in TEXTS.items()}
    for group, copies in enumerate((150, 3, 2)):
        words = prose(120).split()
        for k in range(copies):
            changed = list(words)
            changed[RNG.randrange(120)] = f"new{k}"
            texts[1000 * (group + 1) + k] = " ".join(changed)
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").encode().lower().split()) else set() for i, t in texts.items()}
    links, first = Counter(), {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((first[a], first[b]))
                first = {i: low if f == high else f for i, f in first.items()}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = near_duplicates.near_duplicates(table).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (first[i], links[i]) for i in texts}
    assert near_duplicates.near_duplicates(docs).count() == docs.count()
    assert near_duplicates.near_duplicates(none).isEmpty()


def test_links_are_counted_once_when_a_block_is_empty(spark, monkeypatch):
    """Made-up pairs of near copies, each cut into two blocks of which one may hold both texts."""
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", 200)
    texts = [(2 * i + k, text) for i in range(12) for text in [prose(150)] for k, text in enumerate((text, f"{text} end"))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (i - i % 2, 1) for i, _ in texts}
