"""Small made-up rows, odd ones included, against plain Python versions or planted cases."""

import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, license_scan, neighbours, packing, personal_data, quality, queries, repeats, simhash, toxicity, url_rules
from ledgerlake.llm.common import text_key
from ledgerlake.llm.license_texts import LICENSE_TEXTS

DOCUMENTS = "doc_id long, text string, row_no string, key string, spans string"


def words(seed, n):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefghij"), 5)) for _ in range(n))


def documents(spark, texts):
    """Rows with a null id, a repeated row, and columns named like those that operators use inside."""
    rows = [(i, t, "r", "k", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None), (900, "", "r", "k", "s")], DOCUMENTS)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(words(i, 40) + (" you idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    return spark.createDataFrame(rows + [(None, 0), ("", 0)], "text string, label int").repartition(2).cache()


def test_classifiers_tell_unseen_texts(spark, labelled):
    good, bad, long = words(1000, 50), words(1001, 50) + " you idiot", words(1002, 200_000) + " you idiot"
    df = documents(spark, [good, bad, long]).withColumn("score", F.lit("old"))
    for model, score in (
        (toxicity.fit_toxicity(labelled), toxicity.score_toxicity),
        (quality.fit_quality(labelled, rounds=3, epochs=10), quality.score_quality),
    ):
        got = score(df, model).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
        found = {r.doc_id: r.predicted for r in got}
        assert found[0] == 0 and found[1] == 1
    empty = labelled.limit(0)
    assert toxicity.fit_toxicity(empty).scores([None, "a"]).shape == (2,)
    assert quality.fit_quality(empty).scores([None, "a"]).tolist() == [0.5, 0.5]


def test_nearest_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 12)).astype(np.float32)
    vectors[100:160] = vectors[5]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 12), (502, [float("nan")] * 12), (503, [None] * 12), rows[7], (504, [9.0] * 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=5, sure=0.9999).orderBy("query_id", "rank").collect()
    products = vectors.astype(float) @ vectors.astype(float).T
    for query in range(0, 300, 20):
        order = sorted((-round(products[query, i], 9), i) for i in range(300) if i != query)[:5]
        mine = [r for r in got if r.query_id == query]
        assert [r.vec_id for r in mine] == [i for _, i in order]
        assert np.allclose([-p for p, _ in order], [r.score for r in mine])
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_benchmark_passages(spark):
    item, short = words(1, 40), "too short"
    edited = " ".join(item.split()[1:]) + " other"
    texts = [words(2, 30) + " " + item.upper() + "! " + words(3, 30), words(4, 300), edited, short]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, short), (4, item)], "item_id long, text string")
    df = documents(spark, texts)
    found = decontaminate.find_benchmark_passages(df, benchmark).collect()
    assert {(r.item_id, r.first_word) for r in found} >= {(1, 30), (4, 30)}
    assert all(r.similarity >= 0.8 for r in found)
    left = decontaminate.without_benchmark_passages(df, benchmark)
    assert left.columns == df.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == [-1, 1, 3, 900]


def test_neighbours_in_many_blocks(spark):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(4000, 16)) + 2 * random.normal(size=(8, 16))[np.arange(4000) % 8]).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10, block=300).collect()
    products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(products, -np.inf)
    wanted = {(q, int(i)) for q in range(0, 4000, 20) for i in np.argsort(-products[q])[:10]}
    assert len(got) == len(wanted)
    assert len(wanted & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(wanted)


def repeated_items(texts, items, least=0.8):
    """What a search of every window finds: (text, item, first word of the best window, similarity)."""

    def grams(text):
        parts = text.split()
        return [tuple(parts[i : i + 5]) for i in range(len(parts) - 4)]

    found = set()
    for t, text in enumerate(texts):
        for item_id, item in items:
            have, wanted = grams(text), grams(item)
            m, last, best = len(wanted), None, None
            for start in range(1 - m, len(have)):
                window = have[max(start, 0) : start + m]
                shared = sum((Counter(window) & Counter(wanted)).values())
                likeness = shared / (len(window) + m - shared)
                if likeness < least:
                    continue
                first = max(start, 0)
                if best and first - last > m / 2:
                    found.add((t, item_id, best[1], round(best[0], 9)))
                    best = None
                last = first
                if not best or likeness > best[0]:
                    best = (likeness, first)
            if best:
                found.add((t, item_id, best[1], round(best[0], 9)))
    return found


def test_benchmark_passages_equal_a_search_of_all_windows(spark):
    long, middle, short, periodic = words(50, 80), words(51, 37), words(52, 14), "a b c d e f g " * 6
    halves = " ".join(long.split()[40:] + long.split()[:40])
    shifted = " ".join([*middle.split()[:20], "extra", *middle.split()[20:]])
    texts = [
        f"{words(60, 50)} {halves} {words(61, 20)}",
        f"{words(62, 9)} {shifted} {words(63, 200)} {middle} {middle} {short}",
        " ".join(long.split()[6:]),
        " ".join(long.split()[:73]) + " " + words(64, 3),
        " ".join(long.split()[:60]),
        periodic + words(65, 30) + " " + periodic,
        "",
    ]
    items = [(1, long), (2, middle), (3, short), (4, periodic), (5, words(66, 37))]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    df = spark.createDataFrame([(t,) for t in [*texts, texts[0], None]], "text string")
    found = decontaminate.find_benchmark_passages(df, benchmark)
    keyed = df.distinct().select("text", text_key(F.col("text")).alias("key"))
    rows = [
        (texts.index(r.text), r.item_id, r.first_word, round(r.similarity, 9))
        for r in keyed.join(found, "key").collect()
    ]
    wanted = repeated_items(texts, items)
    assert len(rows) == len(set(rows)) and set(rows) == wanted
    assert {(0, 1), (2, 1), (3, 1), (5, 4)} <= {r[:2] for r in rows}


def test_packing(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a  b   c \n d ", words(5, 3000), "it's 12 o'clock", " ", *[words(i, 10 * i) for i in range(6, 40)]]
    got = packing.pack(documents(spark, texts), f"{folder}/byte_bpe_50k.tiktoken").collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in enumerate(texts[1:], 1):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in got if r.doc_id == i)
        assert [m[0] for m in mine] == list(range(len(mine))) and sum(m[2] for m in mine) == len(ids)
        assert all(crc32(ids[s : s + n].tobytes()) == c for _, s, n, c in mine)
        assert all(m[2] == 2048 for m in mine[1:])
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048


def test_exchanges_empty_bins():
    lengths = np.random.default_rng(0).integers(200, 900, 3000)
    packer = packing.Packer(lengths, 2048)
    before = (packer.free < 2048).sum()
    packer.improve()
    assert (packer.free < 2048).sum() < before
    assert (2048 - np.bincount(packer.bin_of, lengths, len(packer.free)) == packer.free).all() and (packer.free >= 0).all()


def test_pieces_from_long_to_short_need_hardly_more_bins_than_ids_do():
    random = np.random.default_rng(1)
    lengths = np.sort(np.minimum(random.lognormal(5.5, 1, 20_000).astype(int) + 1, 2047))[::-1]
    packer = packing.Packer(lengths, 2048)
    packer.improve()
    assert (packer.free < 2048).sum() <= -(-lengths.sum() // 2048) + 1


# What the fixed patterns must give, written with Python's own search.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        luhn = sum(n // 10 + n % 10 for n in doubled) % 10 == 0
        parts = all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True
        return {"email": True, "ip": parts, "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in KINDS.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


def test_personal_data(spark):
    # Made-up addresses and numbers, with near misses.
    texts = [
        "é😀 a.b@c.de_x@d.ee 1.2.3.4.5 300.1.2.3.4.5.6.7 007.1.1.1",
        "4111 1111-1111 1111 and 4111111111111112 4111  1111 1111 1111 +1 (555) 123-4567. +12",
        "1" * 20_000 + " " + "a" * 20_000,
        *[f"reach my number {n} 10.0.0.{n}" for n in range(3)],
        *[f"call account holder +1 555 010 {1000 + n}" for n in range(8)],
        "call account holder 5550109999",
    ]
    df = documents(spark, texts)
    got = personal_data.detect_personal_data(df).collect()
    assert len(got) == df.count()
    for r in got:
        assert [tuple(s) for s in r.spans if s.kind != "id"] == plain_spans(r.text)
    assert [s.kind for r in got if r.doc_id == len(texts) - 1 for s in r.spans] == ["id"]
    clean = {r.doc_id: r for r in personal_data.redact(df).collect()}
    assert clean[3].text == "reach my number 0 [IP]" and clean[3].key == "k" and clean[None].text is None


def test_texts_with_very_many_numbers(spark):
    # Made-up numbers and addresses.
    parts = [f"é{n}é, " if n % 3 else f"u{n}@b.cd 10.0.0.{n % 300} " for n in range(100_000, 200_000)]
    df = spark.createDataFrame([(i, "".join(parts[:n])) for i, n in enumerate((100_000, 2_000))], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(df).collect()}
    for r in personal_data.detect_personal_data(df).collect():
        assert [tuple(s) for s in r.spans if s.kind != "id"] == plain_spans(r.text)
        done, left = 0, []
        for s in sorted(r.spans, key=lambda s: s.start):
            left += [r.text[done : s.start], f"[{s.kind.upper()}]"]
            done = s.end
        assert clean[r.doc_id] == "".join(left) + r.text[done:]


def test_candidates_overlap_no_known_kind(spark):
    # Made-up numbers and addresses.
    text = " ".join(f"a{n}b u{n}@b.cd-{n}_{n} 10.0.0.{n % 400}" for n in range(1000, 1300))
    got = personal_data.find_personal_data(documents(spark, [text])).where("row.doc_id = 0").first()
    known = {place for kind in personal_data.PATTERNS for s in got[kind] for place in range(s.start, s.end)}
    runs = [m.span() for m in re.finditer(r"[\w-]*[0-9]{3}[\w-]*", text)]
    assert [(s.start, s.end) for s in got.candidates] == [(a, b) for a, b in runs if known.isdisjoint(range(a, b))]
    assert 300 <= len(got.candidates) < len(runs)


def test_learnt_spans_are_broadcast_only_by_size(spark):
    df = documents(spark, ["made-up number +1 555 010 1000"])
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = personal_data.detect_personal_data(df)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_labels_and_words_after_give_identifiers_away(spark):
    # Made-up numbers: each has another word before its label, or none.
    texts = [f"{words(i, 1)} Tel: +1 555 010 {1000 + i}" for i in range(8)]
    texts += [f"+1 555 010 {2000 + i} reaches me {words(i, 1)}" for i in range(8)]
    texts += [f"{words(50 + i, 1)} room {100 + i}" for i in range(8)] + ["room +1 555 010 3000"]
    texts += [f"{words(70 + i, 1)} the {v}" for i in range(4) for v in (f"a{i}@b.cd", f"10.0.0.{i}", f"+1 555 010 {4000 + i}")]
    hidden = ["Tel: 5550109999", "other Tel: 123-45-6789", "5550108888 reaches me", "room 777 tel 5550107777", "see the 5550106666"]
    got = personal_data.detect_personal_data(documents(spark, [*texts, *hidden])).collect()
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.spans if s.kind == "id"] for r in got if r.text}
    assert {i: v for i, v in found.items() if v} == {37: ["5550109999"], 38: ["123-45-6789"], 39: ["5550108888"]}


def test_licenses(spark):
    mit = LICENSE_TEXTS["MIT"]
    texts = ["Copyright (c) 2020 Someone\n\n" + mit.upper(), mit.replace("\n", "\r\n ") + "more", mit.replace("sublicense", "sub-licence")]
    known = spark.createDataFrame(list(LICENSE_TEXTS.items()), "name string, text string")
    got = license_scan.scan_licenses(documents(spark, texts), known).collect()
    assert Counter((r.doc_id, r.license) for r in got) == Counter(
        {(0, "MIT"): 2, (1, None): 1, (2, "MIT"): 1, (None, None): 1, (900, None): 1}
    )


def test_whole_long_licenses(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    rows = [(i, "Copyright 2020 Someone\n" + LICENSE_TEXTS[name].upper().replace("HTTPS:", "HTTP:")) for i, name in enumerate(names)]
    rows.append((len(names), LICENSE_TEXTS["Apache-2.0"].partition("APPENDIX")[0]))
    got = queries.document_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.license for r in sorted(got)] == [*names, "Apache-2.0 terms"]


def test_simhash_groups_equal_brute_force(spark):
    base = words(7, 400).split()
    texts = [" ".join(base), " ".join(base[:-1] + ["new"]), " ".join(base).upper(), words(8, 100), "one two", "\t"]
    texts += [" ".join(base[:i] + ["x"] + base[i + 1 :]) for i in range(0, 400, 10)]
    df = documents(spark, texts)
    got = simhash.simhash_groups(df, "doc_id").collect()
    prints = {r.fingerprint for r in got}
    reach = {p: {p} for p in prints}
    for _ in prints:
        reach = {p: {q for m in s for q in prints if (int(m, 16) ^ int(q, 16)).bit_count() <= 3} for p, s in reach.items()}
    ids = {p: min(r.doc_id for r in got if r.fingerprint == p and r.doc_id is not None) for p in prints}
    assert len(got) == df.count() and all(r.component_id == min(ids[q] for q in reach[r.fingerprint]) for r in got)
    kept = simhash.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got})


def test_unequal_thresholds_find_every_link(spark):
    random = np.random.default_rng(1)
    prints = random.integers(-(2**62), 2**62, 200)
    near = [int(p) ^ sum(1 << int(b) for b in random.choice(60, 3, replace=False)) for p in prints]
    df = spark.createDataFrame([(int(p),) for p in {*prints.tolist(), *near}], "print long")
    assert simhash.linked_prints(df).count() >= 200


@pytest.mark.parametrize("place_suffixes", [repeats.PLACE_SUFFIXES, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, place_suffixes):
    monkeypatch.setattr(repeats, "PLACE_SUFFIXES", place_suffixes)
    monkeypatch.setattr(repeats, "PLACE_WINDOWS", 400 * place_suffixes)
    passage, copy = words(9, 60), words(10, 50)
    texts = [
        words(11, 40) + passage + words(12, 40), passage[:250] + words(13, 20), passage[20:], copy, copy, copy + " é end",
        "z" * 900, "short", words(14, 30) + " " + passage[100:330] + " " + passage[90:320],
        *["".join(chr(0x1F600 + i) for i in range(50))] * 2,  # 200 bytes in 50 characters
    ]
    df = documents(spark, texts)
    rows = [r.text for r in df.collect()]
    data = [(t or "").encode() for t in rows]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = []
    for d in data:
        gone = [any(seen[d[i : i + 200]] > 1 for i in range(max(0, at - 199), min(at, len(d) - 200) + 1)) for at in range(len(d))]
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((len(d), sum(gone), spans, sha256(kept).hexdigest()))
    got = repeats.remove_repeats(df).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == Counter(want)
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_a_common_line_does_not_fill_one_task(spark, monkeypatch):
    line, judge = words(20, 15), repeats.repeated_offsets

    def bounded(common, *others):
        assert len(common) <= 100
        return judge(common, *others)

    monkeypatch.setattr(repeats, "PLACE_SUFFIXES", 20)
    monkeypatch.setattr(repeats, "repeated_offsets", bounded)
    texts = [words(100 + i, 40) + line + words(1000 + i, 40) for i in range(300)]
    got = repeats.remove_repeats(documents(spark, [*texts, texts[7][100:400]])).collect()
    assert {r.doc_id: r.n_removed for r in got if r.n_removed} == {0: len(texts[0]), 7: 300, 300: 300}


def test_places_of_repeats_go_together(spark, monkeypatch):
    """However many places the suffixes are dealt to, a task hands on few rows with where they stand."""
    kept = {}

    def keep(df, name):
        kept[name] = stored(df, name)
        return kept[name]

    stored = repeats.stored
    monkeypatch.setattr(repeats, "stored", keep)
    monkeypatch.setattr(repeats, "PLACE_SUFFIXES", 10)
    text = words(3, 400)
    got = repeats.remove_repeats(documents(spark, [text, text + " end"]).coalesce(1)).collect()
    assert {r.doc_id: r.n_removed for r in got if r.n_removed} == {0: len(text), 1: len(text)}
    assert kept["marks"].where("marks is not null").count() > 3
    assert kept["marks"].where("spots is not null").count() == 1


def test_ranges_are_joined_by_text():
    rows = [(1, 5, 0, 200), (1, 5, 900, 1100), (1, 4, 150, 350), (1, 5, 200, 400), (2, 5, 0, 200), (1, 5, 10, 390)]
    found = repeats.joined_ranges(*np.array(rows).T)
    got = [(r.a, r.b, r.starts.tolist(), r.ends.tolist()) for r in found.itertuples()]
    assert got == [(1, 4, [150], [350]), (1, 5, [0, 900], [400, 1100]), (2, 5, [0], [200])]
    assert repeats.joined_ranges(*np.zeros((4, 0), int)).empty


def test_anchors_do_not_depend_on_chunks(monkeypatch):
    rng = np.random.default_rng(5)
    data = rng.integers(97, 100, 5000).astype(np.uint8)
    data[2000:3000] = 97
    whole = repeats.anchors(data)
    monkeypatch.setattr(repeats, "CHUNK", 300)
    assert all(np.array_equal(a, b) for a, b in zip(whole, repeats.anchors(data)))
    starts = {s for a, b in zip(whole[2], whole[3]) for s in range(a, b + 1)}
    assert starts == set(range(len(data) - repeats.LENGTH + 1))
    assert all(s <= at <= s + repeats.LEFT for at, a, b in zip(whole[0], whole[2], whole[3]) for s in (a, b))


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = {
        "http://www.EXAMPLE.com/en/1?a": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/?q#f": ("a.net", "/es/", "net/es/", "block"),
        "x://a.com": ("a.com", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, verdict string")
    known = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, known).collect()
    assert len(got) == 14 and all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
