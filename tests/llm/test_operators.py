"""The training-data operators against plain versions, on small made-up rows with odd cases."""

import random
import re

import numpy as np
import pytest

from ledgerwash.llm import decontamination, license_scan, mixing, ngram_join, packed_ids, page_language, quality_classifier, quality_rules, url_filter

DOCS = "doc_id long, text string, lang string, source string, node string, n int"


def _prose(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: exact and near copies, texts that repeat themselves, short, empty and null ones, and one very long."""
    base = _prose(1, 120)
    rows = [base, base, [x.upper() for x in base]]
    for k in range(60):
        own = list(base)
        for at in random.Random(k).sample(range(120), k % 5):
            own[at] = f"x{k % 7}"
        rows.append(own)
    rows += [_prose(k, 40) for k in range(50, 70)] + [["a", "b"], ["a", "b"], ["one"], _prose(9, 30) * 20, _prose(11, 30000)]
    return [" ".join(x) for x in rows] + ["", "  \n ", None, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, "clash", 1) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("short, hubs", [(32, 2), (2, 0)])
def test_groups_equal_all_pairs(docs, texts, monkeypatch, short, hubs):
    monkeypatch.setattr(ngram_join, "SHORT", short)
    monkeypatch.setattr(ngram_join, "HUBS", hubs)
    words = [(x or "").lower().split() for x in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(sets))}


def test_packed_ids_round_trip():
    draw = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 5000):
        for high in (1, 2, 50000, 1 << 32):
            ids = draw.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
            data = packed_ids.pack(ids)
            assert (packed_ids.unpack(data) == ids).all()
            assert (packed_ids.unpack(data, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_mix_reaches_targets_and_repeats_itself(docs, texts):
    plan = mixing.mix(docs, [5, 2, 1], block=8).collect()
    assert sorted(plan, key=str) == sorted(mixing.mix(docs, [5, 2, 1], block=8).collect(), key=str)
    assert len(plan) == len(texts) and all(0 <= r.taken <= 2 * r["size"] for r in plan)
    total = sum(r["size"] for r in plan)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * total


def test_small_source_reaches_its_target_in_a_large_table(spark):
    rows = [(i, " ".join(["w"] * (10 + i % 31)), "", "small" if i < 100 else "large", "", 1) for i in range(5000)]
    own = [r for r in mixing.mix(spark.createDataFrame(rows, DOCS), [1, 1], shard_rows=100).collect() if r.source == "small"]
    assert len(own) == 100 and own[0].target == 2 * own[0].source_size and all(r.taken >= r["size"] for r in own)
    assert own[0].target - sum(r.taken for r in own) < 64


def test_statistics_equal_plain_counts(docs, texts):
    got = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality_rules.text_statistics(docs).collect()}
    for i, text in enumerate(texts):
        w, seen = (text or "").split(), {}
        for k in range(len(w) - 7):
            seen.setdefault(tuple(w[k : k + 8]), []).append(k)
        assert got[i] == (len(w), len({k + j for v in seen.values() if len(v) > 1 for k in v for j in range(8)}))


def test_outlier_is_rejected(spark):
    rows = [(i, " ".join(_prose(i, 100)), "en", "s", "", 1) for i in range(300)] + [(999, " ".join(f"{x}%%%" for x in _prose(5, 100)), "en", "s", "", 1)]
    judged = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert not judged.pop(999) and all(judged.values())


def test_small_sources_are_judged_by_all_texts_of_their_language(spark):
    marked = lambda seed: " ".join(f"{x}%%%" for x in _prose(seed, 100))
    rows = [(i, " ".join(_prose(i, 100)), "en", "large", "", 1) for i in range(300)]
    rows += [(1000 + i, marked(i), "en", "small", "", 1) for i in range(5)] + [(1005, " ".join(_prose(5, 100)), "en", "small", "", 1)]
    rows += [(2000 + i, marked(i), "fr", "small", "", 1) for i in range(5)] + [(2005, " ".join(_prose(6, 100)), "fr", "small", "", 1)]
    judged = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(judged) == len(rows)
    assert {i for i, kept in judged.items() if not kept} == {*range(1000, 1005), *range(2000, 2005)}


def test_leaks_survive_changed_words(spark):
    item = _prose(77, 30)
    changed = [f"y{i}" if i % 7 == 3 else x for i, x in enumerate(item)]
    rows = [(1, " ".join(_prose(2, 50) + item + _prose(3, 9))), (2, ", ".join(_prose(4, 5) + changed).upper()), (3, " ".join(_prose(6, 300))), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in found) == [(1, 7, 50), (2, 7, 5)]


def test_leaks_of_short_items(spark):
    """Items of any length, whole and with each of their words changed in turn."""
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in range(1, 13)}
    rows, want = [], set()
    for n, words in items.items():
        for changed in range(-1, n):
            text = [f"y{k}" if k == changed else x for k, x in enumerate(words)]
            rows.append((100 * n + changed + 1, " ".join(["before", *text, "after"])))
            if changed < 0 or n >= 7:
                want.add((100 * n + changed + 1, n))
    bench = spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()] + [(99, "...")], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and {r.start for r in found} == {1}


def test_mixed_documents_keep_columns_of_any_name(spark):
    rows = [(i, f"a b c {i}", "s", 1, 2, 3, 4) for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, key_ int, part_ int, part int, document int")
    mixed = mixing.mixed_documents(documents, mixing.mix(documents, [1]))
    assert mixed.columns == documents.columns and {tuple(r)[3:] for r in mixed.collect()} == {(1, 2, 3, 4)}


def test_license_places_and_suppression(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0. MIT license; MIT-License"), (2, None), (3, "no terms here")]
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(d.label, d["first"]) for d in found[1].detections if d.firm] == [("apache", 3), ("mit", 8), ("mit", 10)]
    assert [d.label for d in found[1].detections if d.kept and not d.firm] == ["apache-2.0", "mit", "mit"]
    assert found[2].n_words == 0 and not found[2].detections and not found[3].detections


def _spellings(pattern):
    """The texts that a license's name matches."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|([^()])(\?)", pattern)
    if not part:
        return {pattern}
    choices = part[1].split("|") if part[1] is not None else list(part[3] or part[5])
    choices += [""] * bool(part[2] or part[4] or part[6])
    return {x for c in choices for x in _spellings(pattern[: part.start()] + c + pattern[part.end() :])}


def test_every_license_name_holds_a_keyword():
    for label, keywords, name in license_scan.NAMES:
        spellings = {x for x in _spellings(name) if re.fullmatch(name, x)}
        assert spellings, label
        assert not [x for x in spellings if not any(f" {k}" in f" {x}" for k in keywords.split("|"))], label


def test_license_names_without_other_mentions(spark):
    statements = {
        "released under the WTFPL": "wtfpl", "Distributed under the EUPL 1.2": "eupl", "Released under ODbL 1.0": "odbl-1.0",
        "distributed under the terms of the\nGPL v3": "gpl-3.0", "Licensed under the Expat license": "mit", "licensed under GPL version 1": "gpl-1.0",
        "the FreeBSD license": "bsd-2-clause", "the zero clause BSD license": "0bsd",
    }
    found = license_scan.scan(spark.createDataFrame(list(enumerate(statements)), "doc_id long, text string")).collect()
    assert [[d.label for d in r.detections if d.kept] for r in sorted(found)] == [[x] for x in statements.values()]
    assert [r.n_words for r in sorted(found)] == [len(x.split()) + x.count(".") for x in statements]


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://B.A.org/xy?q"), (2, "https://a.org/y"), (3, "http://aorg/x"), (4, None), (5, "a.org/x")], "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert got == {1: ("b.a.org", "a.org/x", "block"), 2: ("a.org", "org/", "allow"), 3: ("aorg", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow")}


def test_quality_scores_separate_marked_up_texts(spark):
    rows = [(i, " ".join(x + "%%%" * (i % 4 == 0) for x in _prose(i, 80))) for i in range(400)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.score(documents, quality_classifier.fit(documents, labels)).collect()}
    assert all(0 <= x <= 1 for x in scores.values()) and len(scores) == 402
    assert min(scores[i] for i in range(200, 400) if i % 4) > max(scores[i] for i in range(200, 400) if i % 4 == 0)


def test_page_language(spark):
    known = [(i, "der hund und die katze sind im haus " * 5 if i % 2 else "the dog and the cat are in the house " * 5, "de" if i % 2 else "en") for i in range(20)]
    pages = [(1, "http://x.example/1", "<html lang='en'><p>die katze und der hund sind im haus und die maus auch"), (2, "http://x.example/2", None), (3, None, "<html lang=de>")]
    got = {r.page_id: r.lang for r in page_language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), spark.createDataFrame(known, "doc_id long, text string, lang string")).collect()}
    assert got[1] == "de" and set(got) == {1, 2, 3} and None not in got.values()


def test_scores_without_anything_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for own in (documents, documents.limit(0)):
        network = quality_classifier.fit(own, spark.createDataFrame([(1, 0)], "doc_id long, quality int"))
        assert [r.score for r in quality_classifier.score(own, network).collect()] == [0.5] * own.count()


def test_many_languages_with_odd_names(spark):
    known = [(i, " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{x}" for x in "abcdefgh") * 5, f"l'{i}\\") for i in range(150)]
    pages = [(i, f"http://x{i}.example/", f"<p>{text}") for i, text, _ in known[:20]]
    got = page_language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), spark.createDataFrame(known, "doc_id long, text string, lang string")).collect()
    assert {r.page_id: r.text_lang for r in got} == {i: name for i, _, name in known[:20]}
