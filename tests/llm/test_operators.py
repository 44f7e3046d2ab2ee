"""Operators of the corpus package against brute force on small rows made up for the tests.

All names, numbers, addresses and tokens in here are invented.
"""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm import decontamination, html_content, language_id, licenses, mixing, personal_data, quality, repeats, simhash
from vitrine.llm.components import connected_components
from vitrine.llm.text import word_count
from vitrine.llm.vector_search import nearest

SCHEMA = "doc_id long, text string, lang string, source string, component_id int, size int"
WORDS = [f"{a}{b}{c}" for a in ("ba", "do", "ki", "lu", "mé") for b in "nrst" for c in ("a", "ing", "or", "um")]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def frame(spark, texts, **columns):
    """Documents with columns whose names clash with results."""
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [None, "", " \n\t ", "x", "é", "\0" * 60, "ab " * 3000, "💡 %%% 123", "a" * 20000]


def test_position_triples_cover_any_four_positions():
    triples = list(map(set, simhash.position_triples()))
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprint_counts_bits_of_all_shingles():
    words = (prose(1, 9) + " BA " + prose(1, 9)).lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" \n".join(words).encode()) % 2**64 == expected
    assert simhash.fingerprint(b" \t") == 0


@pytest.mark.parametrize("block", [4096, 16])
def test_fingerprint_links_connect_what_brute_force_connects(spark, block):
    rng = random.Random(3)
    prints = {0, -1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for _ in range(25)}
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), block=block)
    labels = {r["node"]: r["component"] for r in connected_components(found).collect()}
    group = {p: p for p in prints}
    for a, b in combinations(prints, 2):
        if ((a ^ b) % 2**64).bit_count() <= 4 and group[a] != group[b]:
            old = group[b]
            group = {p: group[a] if g == old else g for p, g in group.items()}
    found_groups, expected = {}, {}
    for p in prints:
        found_groups.setdefault(labels.get(p, p), set()).add(p)
        expected.setdefault(group[p], set()).add(p)
    assert sorted(map(sorted, found_groups.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    rows = connected_components(chain).collect()
    assert len(rows) == 203 and len({r["component"] for r in rows if r["node"] <= 200}) == 1
    assert len({r["component"] for r in rows}) == 2
    assert connected_components(chain.where("a < 0")).count() == 0


def test_near_duplicates_of_odd_and_repeated_rows(spark):
    docs = frame(spark, [*ODD, prose(1), prose(2), prose(1).upper().replace("É", "é"), prose(1)])
    rows = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert len(rows) == len(ODD) + 4
    assert rows[0] == rows[1] == rows[2] == 0
    assert rows[9] == rows[11] == rows[12] == 9 and rows[10] == 10
    assert simhash.near_duplicates(docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("passages_at_once", [4096, 3])
def test_repeats_match_brute_force(spark, passages_at_once):
    shared = [prose(50 + i, 14) for i in range(4)]
    rng = random.Random(5)
    texts = [*ODD]
    for i in range(60):
        texts.append(" ".join(rng.choice([prose(i * 9 + k, 8), rng.choice(shared), rng.choice(shared)[rng.randrange(30) :]]) for k in range(6)))
    texts += [texts[20], "ba " * 90, "ba " * 40 + texts[30][:49], None]
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(frame(spark, texts), block_bytes=3000, passages_at_once=passages_at_once).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        strings = [raw[a : a + 50] for a in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for a, string in enumerate(strings):
            if string in seen:
                gone[a : a + 50] = b"\1" * 50
        seen.update(strings)
        assert rows[i]["kept"] == bytes(c for c, g in zip(raw, gone, strict=True) if not g), i
        assert rows[i]["n_bytes"] == len(raw)
        assert sum(s["end"] - s["start"] for s in rows[i]["spans"]) == sum(gone)
    assert repeats.remove_repeats(frame(spark, texts).where("doc_id < 0")).count() == 0


def test_maximal_repeats_have_all_occurrences():
    core = "k" * 30 + "m" * 25
    found = {(n, tuple(sorted(zip(t.tolist(), o.tolist(), strict=True)))) for n, t, o in
             repeats.maximal_repeats([f"a{core}xy".encode(), f"b{core}xz".encode(), f"{core}q".encode()])}
    assert found == {(56, ((0, 1), (1, 1))), (55, ((0, 1), (1, 1), (2, 0)))}


def test_benchmark_phrases_match_brute_force_in_any_number_of_passes(spark):
    items = [(1, prose(1, 30)), (2, "ba na"), (3, "Bana, KIRING!"), (4, ""), (5, None), (None, prose(9, 13)), (1, prose(1, 30))]
    texts = [*ODD, prose(1, 30), prose(4, 20) + " " + prose(1, 30)[20:130] + " " + prose(4, 9), "bana-kiring", prose(9, 13)]
    swapped = prose(1, 13).split()
    swapped[3], swapped[4] = swapped[4], swapped[3]
    texts.append(" ".join(swapped))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    results = []
    for size in (1 << 20, 150):
        found = decontamination.find_benchmark_passages(frame(spark, texts), benchmark, pass_bytes=size)
        rows = {r["doc_id"]: r["benchmark"] for r in found.collect()}
        results.append({i: (r["n_words"], r["n_hit"], sorted({s["item"] for s in r["spans"]})) for i, r in rows.items()})
        assert "1" in rows[len(texts) - 1]["near"] and rows[len(texts) - 1]["n_hit"] == 0
    assert results[0] == results[1]
    assert results[0][9] == (30, 30, ["1"]) and results[0][11] == (2, 2, ["3"]) and results[0][12] == (13, 13, [""])
    assert results[0][0] == (0, 0, [])
    empty = decontamination.find_benchmark_passages(frame(spark, texts), benchmark.where("item_id < 0"))
    assert empty.where(decontamination.contaminated()).count() == 0


def test_nearest_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in row] for row in rng.integers(-3, 4, (300, 6)) / 4]
    rows = [*enumerate(vectors), (300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, []), (None, vectors[0]), (5, vectors[5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 50 = 0"), vectors_per_block=64, queries_per_block=2).collect()
    whole = np.floor(np.array(vectors) * 256)
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert got == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert nearest(table, table.where("vec_id < 0")).count() == 0


def test_source_targets_stop_at_three_times_the_size():
    targets = mixing.source_targets({"b": 1000, "a": 10, None: 500, "c": 0})
    assert targets["a"] == 30 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1510)
    # "a" weighs 5, "b" 2, "c" 1, and null comes last, so it weighs 5 again.
    assert targets[None] == pytest.approx(1480 * 5 / 7)


def test_mix_meets_targets_and_column_means(spark):
    rows = [(i, "s" * (i % 3), 1 + i * 37 % 400, float(i % 2)) for i in range(3000)] + [(None, None, 50, 1.0), (1, "s", 38, 1.0), (9999, None, 0, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int, even double")
    mixed = mixing.mix_sources(docs, F.col("words"), means={"even": 0.7})
    assert mixed.columns == [*docs.columns, "mix"] and mixed.count() == len(rows)
    assert mixed.where("mix.copies not between 0 and 3").count() == 0
    taken = mixed.groupBy("source").agg(F.sum(F.col("mix.copies") * F.col("words")).alias("n"), F.max("mix.target").alias("t"))
    assert all(r["n"] == pytest.approx(r["t"], rel=0.02) for r in taken.where("source is not null").collect())
    words = F.col("mix.copies") * F.col("words")
    assert mixed.agg(F.sum(words * F.col("even")) / F.sum(words)).first()[0] == pytest.approx(0.7, abs=0.06)
    again = mixing.mix_sources(docs.repartition(5), F.col("words"), means={"even": 0.7})
    assert sorted(map(repr, again.select("doc_id", "mix.copies").collect())) == sorted(map(repr, mixed.select("doc_id", "mix.copies").collect()))


def test_steps_find_the_rates_of_sources(spark, monkeypatch):
    sized = spark.createDataFrame([("a", 10), ("a", 30), ("b", 1000), (None, 7), ("d", 50), ("e", 0)], "source string, size long")
    # From one hundredth of a source to just below, and exactly, three times its size.
    targets = {"a": 119.99, "b": 10.0, None: 21.0, "d": 50.0, "e": 0.0}
    multipliers, _ = mixing.balance(sized, targets, {})
    rates = {s: min(math.exp(m), 3) for s, m in multipliers.items()}
    assert rates == pytest.approx({"a": 119.99 / 40, "b": 0.01, None: 3, "d": 1, "e": 0}, rel=1e-8, abs=1e-12)
    monkeypatch.setattr(mixing, "STEPS", 0)
    start, _ = mixing.balance(sized, targets, {})
    assert start["a"] == start["b"] == 0


def test_mix_meets_targets_despite_very_long_documents(spark):
    rows = [(i, "ab"[i % 2], 400) for i in range(20000)] + [(20000 + i, "ab"[i % 2], 1_000_000) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int")
    for weights in ((1.0, 4.0), (2.0, 3.0), (1.0, 2.0)):
        mixed = mixing.mix_sources(docs, F.col("words"), weights=weights)
        taken = mixed.groupBy("source").agg(F.sum(F.col("mix.copies") * F.col("words")).alias("n"), F.max("mix.target").alias("t"))
        assert all(r["n"] == pytest.approx(r["t"], rel=0.001) for r in taken.collect())


def test_word_count(spark):
    counts = {r["doc_id"]: r["n"] for r in frame(spark, ODD).select("doc_id", word_count(F.col("text")).alias("n")).collect()}
    assert [counts[i] for i in range(len(ODD))] == [len((t or "").encode().split()) for t in ODD]


def test_language_of_held_out_texts(spark):
    kinds = {"aa": "bdk", "bb": "lmn", "cc": "rst"}

    def text(i: int, lang: str) -> str:
        rng = random.Random(i)
        return " ".join("".join(rng.choice(kinds[lang]) + rng.choice("aeiou") for _ in range(3)) for _ in range(1 + i % 20))

    langs = {i: sorted(kinds)[i % 3] for i in range(300)}
    docs = frame(spark, [text(i, lang) for i, lang in langs.items()], lang=langs)
    model = language_id.train(docs.where("doc_id < 200"))
    found = language_id.identify_language(docs.where("doc_id >= 200"), model, output="size").collect()
    assert np.mean([r["size"]["lang"] == r["lang"] for r in found]) >= 0.97
    odd = {r["doc_id"]: r["language"]["lang"] for r in language_id.identify_language(frame(spark, ODD), model).collect()}
    assert [i for i in range(len(ODD)) if odd[i] == "und"] == [0, 1, 2, 5, 7]
    nothing = language_id.train(docs.where("doc_id < 0"))
    assert {r["language"]["lang"] for r in language_id.identify_language(docs, nothing).collect()} == {"und"}


def test_codewords_stay_apart():
    for n in (1, 2, 4, 5, 9, 40):
        codes = language_id.codewords(n)
        assert len({tuple(row) for row in codes.tolist()}) == n


def test_quality_is_learned_from_every_pair(spark):
    rng = np.random.default_rng(3)
    rows = rng.random((7000, 16))
    good = rows[:, 0] + 0.5 * rng.random(7000) > 0.8
    table = spark.createDataFrame([(int(g), r) for g, r in zip(good, rows.tolist())], "good long, features array<double>").repartition(7)
    model = quality.fit(table.checkpoint())
    strength = (rows - rows.mean(axis=0)) / (rows.std(axis=0) + 1e-3) @ model.weights
    assert model.threshold == pytest.approx(np.quantile(strength, 1 - good.mean(), method="midpoint"), abs=1e-6)
    # The loss over all pairs has no slope at the weights.
    scaled = (rows - rows.mean(axis=0)) / (rows.std(axis=0) + 1e-3)
    wrong = 1 / (1 + np.exp(strength[good][:, None] - strength[~good]))
    slope = (wrong.sum(axis=1) @ scaled[good] - wrong.sum(axis=0) @ scaled[~good]) / wrong.size - quality.RIDGE * model.weights
    assert np.abs(slope).max() < 1e-3


def test_quality_of_held_out_texts(spark):
    texts = [prose(i) if i % 3 else prose(i).upper().replace(" ", "!! ") for i in range(240)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    rows = quality.score_quality(docs.where("doc_id >= 160"), model).collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in rows)
    odd = quality.score_quality(frame(spark, ODD), model).collect()
    assert all(0 <= r["quality"] <= 1 for r in odd)
    assert quality.score_quality(docs, quality.train(docs, labels.where("quality > 1"))).count() == 240


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>No</title><style>p{}</style><script>var a='</p><p>no';</script></head><body>"
        "<nav><ul><li><a href='/a>b'>Menu one</a></li></ul></nav><!-- <p>no</p> --><div class='ad'>Buy now</div>"
        "<article><h1>A &amp;\n title</h1><p>First <b>bo</b>ld&nbsp; text<p>Second<br>line</p>"
        "<aside>Read also this and that</aside><p>Third one here</p></article>"
        "<div id='comments'><p>I like it very much</p></div><footer>&copy; someone</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>Only &lt;text"), (5, "<nav>x"), (None, page)], "page_id long, html string")
    weights = html_content.learn_weights(pages)
    rows = [(r["page_id"], r["main_text"]) for r in html_content.extract_main_text(pages, weights).collect()]
    text = "A & title\nFirst bold text\nSecond line\nThird one here"
    assert sorted(rows, key=repr) == sorted([(1, text), (2, ""), (3, ""), (4, "Only <text"), (5, ""), (None, text)], key=repr)


def test_main_text_inside_of_layout_elements_that_name_a_sidebar(spark):
    def page(i: int) -> str:
        return (
            f"<body><form id='page-form'><div class='content-sidebar-wrap'>Skip to text<nav>{prose(i, 90)}</nav><main><article><p>{prose(i + 50)}</p>"
            f"<div class='share-links'><ul><li>Send it</li></ul></div></article></main><div class='left-sidebar'><div><p>{prose(i, 9)}</p></div></div>"
            f"<aside><article><p>{prose(i, 30)}</p></article></aside></div></form></body>"
        )

    pages = spark.createDataFrame([(i, page(i)) for i in range(8)], "page_id long, html string")
    learned = html_content.learn_weights(pages)
    rows = {r["page_id"]: r["main_text"] for r in html_content.extract_main_text(pages, learned).collect()}
    assert rows == {i: prose(i + 50) for i in range(8)}
    # Without an article the wrapper is known from other pages.
    plain = f"<div class='content-sidebar-wrap'><div class='entry'><p>{prose(3)}</p></div><div class='left-sidebar'><div>No</div></div></div>"
    assert html_content.main_text(plain, learned) == prose(3)
    unseen = f"<div class='layout sidebar'><main><article><p>{prose(3)}</p></article></main></div>"
    assert html_content.main_text(unseen, html_content.Weights({})) == prose(3)


def test_main_text_on_both_sides_of_a_long_menu():
    menu = "".join(f"<li><a href='#{i}'>Part {i}</a></li>" for i in range(300))
    page = f"<nav>{menu}</nav><article><p>{prose(1, 9)}</p><nav><ul>{menu}</ul></nav><p>{prose(2, 90)}</p><aside>{menu}</aside><p>{prose(3, 9)}</p></article>"
    assert html_content.main_text(page, html_content.Weights({})) == "\n".join([prose(1, 9), prose(2, 90), prose(3, 9)])


def test_licenses(spark):
    texts = [*ODD, f"{prose(1)}\nReleased under the MIT License.\nAll rights\nreserved", "Licensed under CC BY-NC 4.0.", "CC-BY cc by"]
    rows = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert [(p["label"], p["start"]) for p in rows[9]["phrases"]] == [("reserved", 65)]
    assert [(n["label"], n["start"]) for n in rows[9]["notices"]] == [("mit", 60)]
    assert {n["label"] for n in rows[10]["notices"]} == {"cc-by-nc-4.0"}
    assert [p["start"] for p in rows[11]["phrases"]] == [0, 2]
    assert rows[0]["n_words"] == 0 and not rows[6]["phrases"]


def test_license_notices_wherever_lines_end(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    narrow = f"{prose(1)} " + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software".replace(" ", "\n")
    scattered = " ".join(f"{word} {prose(i, 40)}" for i, word in enumerate("you may not use this file in with the license".split()))
    twice = "Released under the MIT License. " * 2 + prose(2) + " released under the MIT license"
    rows = {r["doc_id"]: r["licenses"]["notices"] for r in licenses.find_licenses(frame(spark, [bsd, narrow, scattered, twice])).collect()}
    found = {i: [(n["label"], n["start"], n["share"]) for n in notices] for i, notices in rows.items()}
    assert found == {0: [("bsd", 0, 1.0)], 1: [("mit", 60, 1.0)], 2: [], 3: [("mit", 0, 1.0), ("mit", 5, 1.0), ("mit", 70, 1.0)]}


def test_license_windows_match_brute_force():
    notices = {prose(i, 6): str(i) for i in range(20)}
    templates = licenses.Templates({}, notices, {w: len(w) for w in WORDS}, 0.8)
    for seed in range(100):
        words = licenses.words_of(prose(seed + 100, 80))
        met = {
            number for number, (ordered, needed, _) in enumerate(templates.notices)
            if any(len(set(ordered).intersection(words[i : i + templates.widths[number]])) >= needed for i in range(len(words)))
        }
        assert {number for number, _, _ in templates.windows(words)} == met


def test_prefix_filter_finds_what_counting_finds():
    notices = {prose(i, 12): str(i) for i in range(30)}
    templates = licenses.Templates({}, notices, {w: len(w) for w in WORDS}, 0.6)
    for seed in range(300):
        block = set(licenses.words_of(prose(seed, 25)))
        shared = {label: set(licenses.words_of(t)) & block for t, label in notices.items()
                  if len(set(licenses.words_of(t)) & block) >= 0.6 * len(set(licenses.words_of(t))) - 1e-9}
        assert set(templates.find_notices(block)) == {a for a, x in shared.items() if not any(x < y for y in shared.values())}


def test_a_secret_named_once_is_found_at_every_repetition():
    # A made-up password; by their form alone, tokens are rather no secrets.
    labels = len(personal_data.LABELS)
    field = personal_data.Field({"any": 0}, np.eye(labels)[:1] * 2, np.zeros((labels, labels)), np.eye(labels) * 8 - 4)
    for times in (1, 5, 40, 400):
        text = "ab12cd35 is sold, password: ab12cd34 " + " ".join(f"{prose(i, 4)} ab12cd34" for i in range(times))
        base, added = personal_data.find_spans(text, field)
        assert not base and [text[start:end] for _, start, end in added] == ["ab12cd34"] * (times + 1)


def test_personal_data_patterns_and_repeated_tokens(spark):
    secret = "9f3a77c0d1e24b5896aa01"
    texts = [f"{prose(i, 8)} token = \"{i:04x}{secret}\" {prose(i, 5)} and 12 or {i}." for i in range(80)]
    texts += [*ODD, f"token = \"{secret}\" is {prose(3, 20)} {secret} again", "a@b@c.de 1.2.3.400 10.0.0.1, +1 (555) 010-9999, 4111 1111 1111 1111"]
    docs = frame(spark, texts)
    field = personal_data.train(docs)
    rows = {r["doc_id"]: r["personal"] for r in personal_data.find_personal_data(docs, field).collect()}
    last = texts[-1]
    assert [(s["kind"], last[s["start"] : s["end"]]) for s in rows[len(texts) - 1] if s["pattern"]] == [
        ("email", "b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    twice = rows[len(texts) - 2]
    assert [texts[-2][s["start"] : s["end"]] for s in twice] == [secret, secret]
    assert all(not rows[80 + i] for i in range(len(ODD)))
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs, field).collect()}
    assert masked[80] is None and secret not in masked[len(texts) - 2] and "[card]" in masked[len(texts) - 1]


@pytest.mark.parametrize(
    "begin, end",
    [
        ("<article class='post category-social'>", "</article>"),
        ("<article class='post with-sidebar'>", "</article>"),
        ("<main id='main-share'>", "</main>"),
        ("<div class='has-related-links'>", "</div>"),
        ("<div class='page-newsletter-wide'>", "</div>"),
        ("<form id='aspnet' method='post'>", "</form>"),
        ("<div class='page social'><article>", "</article></div>"),
    ],
)
def test_layout_names_do_not_hide_the_main_text(begin, end):
    beside = "<nav><ul><li>Home<li>News</ul></nav>", "<div class='cookie-banner'>We use cookies</div><footer>About us</footer>"
    page = f"<body>{beside[0]}{begin}<h1>A title</h1><p>{prose(1)}<p>{prose(2)}{end}{beside[1]}</body>"
    assert html_content.main_text(page, html_content.Weights({})) == "\n".join(["A title", prose(1), prose(2)])


def test_adverts_notices_and_comments_are_left_out():
    comment = f"<article><p>{prose(9, 90)}</p></article>"
    page = (
        f"<article><p class='intro'>{prose(1)}</p><p class='advert'>Buy this now<p>{prose(2)}</p><ul><li class='notice'>Mind this<li>{prose(3, 9)}</ul>"
        f"</article><section class='comments'>{comment * 3}</section><div id='cookie'>Cookies!</div>"
    )
    assert html_content.main_text(page, html_content.Weights({})) == "\n".join([prose(1), prose(2), prose(3, 9)])


def test_signs_that_are_no_letters_have_no_language():
    for text in ("½ ²", "①", "12 % _", "💡"):
        assert language_id.profile(text.encode()) is None
    assert language_id.profile("① é".encode()) is not None


def test_a_rare_language_is_learned(spark):
    rows = [(i, prose(i), "common") for i in range(3000)] + [(i, " ".join("ŋøŧ æðđ ĸłæ".split() * 9) + f" {i}", "rare") for i in range(3000, 3006)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, rows=200)
    assert model.languages == ["common", "rare"]
    found = language_id.identify_language(docs.where("doc_id > 2990"), model)
    assert all(r["lang"] == r["language"]["lang"] for r in found.collect())


def test_mixing_keeps_columns_of_any_name(spark):
    rows = [(i, f"s{i % 2}", i, i * 2, f"x{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_size int, mix_copies int, mix_source string")
    found = mixing.mix_sources(docs, F.lit(10))
    assert sorted(r[:5] for r in map(tuple, found.collect())) == rows
