"""Mixtures, phrases and spelling variants of small made-up texts, against plain Python versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixing, phrases, queries, spelling

DOCUMENTS = "doc_id long, source string, lang string, text string, size string, part string, phrase string, word string"


def documents(spark, rows):
    """Rows of (source, lang, text) with ids, columns named like those that operators use inside, a repeated row and nulls."""
    more = [(i, *row, "s", "p", "f", "w") for i, row in enumerate(rows)]
    return spark.createDataFrame([*more, more[0], (None,) * 8, (900, "b", "en", "", "s", "p", "f", "w")], DOCUMENTS)


@pytest.fixture(scope="module")
def rows():
    """Texts of random words from a small vocabulary, with line ends and punctuation; one source has most of them."""
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("abcdefgÉé"), random.integers(1, 9))) for _ in range(60)]
    ends = [" "] * 12 + [". ", "\n", ",", "  ", "\t"]
    texts = ["".join(w + e for w, e in zip(random.choice(words, n), random.choice(ends, n))) for n in random.integers(0, 120, 150)]
    return [("a" if i % 3 else "bcdef"[i % 5], [None, "en", "de"][i % 3], t) for i, t in enumerate(texts)]


def test_targets_share_by_weight_up_to_a_limit(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 0), ("é", 1000)], "source string, source_size long")
    got = {r.source: (r.source_no, r.target) for r in mixing.source_targets(sizes, [3, 1], 1.5, 2).collect()}
    # a and b stop at twice their size, and the rest goes to é.
    assert got == {"a": (0, 20), "b": (1, 200), "é": (2, 1665 - 220), None: (3, 0)}


def test_permutation_is_one_and_can_be_undone(spark):
    key, there, back = [F.lit(1)], F.sequence(F.lit(0), F.lit(23)), F.sequence(F.lit(23), F.lit(0))
    moved = spark.range(1000).select("id", mixing.permuted(F.col("id"), F.lit(1000), key, there).alias("to"))
    pairs = moved.select("id", "to", mixing.permuted(F.col("to"), F.lit(1000), key, back).alias("from")).collect()
    assert sorted(r["to"] for r in pairs) == list(range(1000)) and all(r["from"] == r["id"] for r in pairs)
    assert sum(r["to"] == r["id"] for r in pairs) < 10


def test_mixture_meets_targets(spark, rows):
    df = documents(spark, rows)
    placed, mixture = mixing.mix_sources(df, [3, 1, 2], block=16)
    placed, pieces = placed.collect(), mixture.collect()
    assert len(placed) == df.count()
    sizes = Counter(len((r.text or "").split()) for r in df.collect())
    assert Counter(r["size"] for r in placed) == sizes
    taken = Counter()
    for r in pieces:
        taken[r.source_no, r.start] += r.words
    targets = {r.source_no: r.target for r in placed}
    for source, target in targets.items():
        assert sum(n for (s, _), n in taken.items() if s == source) == round(target)
    assert all(taken[r.source_no, r.start] <= 2 * r["size"] for r in placed if r["size"])
    # Pieces fill a slot without gaps, and slots a shard.
    slots = defaultdict(list)
    for r in pieces:
        slots[r.shard, r.slot].append((r.offset, r.words))
    for parts in slots.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 16
    assert {slot for _, slot in slots} == set(range(len(slots)))
    again = mixing.mix_sources(df.repartition(7), [3, 1, 2], block=16)[1].collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, pieces))


def test_mixture_of_empty_tables(spark, rows):
    for df in (documents(spark, rows).limit(0), documents(spark, rows).where("doc_id = 900")):
        placed, mixture = mixing.mix_sources(df, [1])
        assert mixture.count() == 0 and placed.count() == df.count()


def phrases_by_hand(rows, longest, least, covered, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in found.items():
            if any(inside(p, q) and 100 * b >= covered * a for q, b in found.items()):
                continue
            score, cut = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        n = sum(a for p, a in c.items() if len(p) == 1)
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, n, -score


def test_phrases_equal_brute_force(spark, rows):
    df = documents(spark, rows + [("x", "en", "No. Yes,no;YES no\x0byes"), ("x", "", "a b a b")])
    plain = [(r.lang, r.text) for r in df.collect()]
    for longest, least, covered, top in ((3, 10, 50, 2000), (2, 3, 50, 20)):
        got = phrases.mine_phrases(df, longest, least, covered, top).collect()
        assert sorted(map(tuple, got)) == sorted(phrases_by_hand(plain, longest, least, covered, top))
    assert phrases.mine_phrases(df.limit(0)).count() == 0


def test_full_tries_leave_as_runs_without_losing_phrases(rows, monkeypatch):
    for name, value in {"BURST": 50, "FULL": 2000, "WAITING": 300}.items():
        monkeypatch.setattr(phrases, name, value)
    # One text has no end of a piece, so its words wait in several parts.
    texts = [r[2] for r in rows] + [re.sub(r"[.,\n]", " ", " ".join(r[2] for r in rows))]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    runs = [r for b in phrases.counted_runs(iter([batch]), 3, np.uint64(4)) for r in b.to_pylist()]
    assert len(runs) > 12 and {r["part"] for r in runs} == {0, 1, 2, 3}
    found, parts = Counter(), defaultdict(set)
    for r in runs:
        for row in pa.ipc.open_stream(r["run"]).read_all().to_pylist():
            found[row["phrase"].decode()] += row["n"]
            parts[row["phrase"]].add(r["part"])
    assert max(map(len, parts.values())) == 1
    wanted = Counter()
    for text in texts:
        for piece in re.split(r"[.\n,]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
            words = piece.split()
            wanted[""] += len(words)
            wanted.update(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    assert found == wanted


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 2_999_999_999_999, 3_000_000_000_001, 3_000_000_000_007
    counts = spark.createDataFrame([("en", "x y", a), ("en", "x", left), ("en", "y", right)], "lang string, phrase string, a long")
    assert phrases.cohesion(counts).first().score == 10**6 * a * a // (left * right)


def test_trie_bursts_below_one_word(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 100)
    trie = phrases.PhraseTrie(3)
    for i in range(2000):
        trie.add([b"the", b"%d" % i, b"x"])
        trie.count()
    assert len(trie.containers) > 40 and max(map(len, trie.containers)) <= 100
    found = {p: n for _, ps, ns in trie.runs() for p, n in zip(ps.to_pylist(), ns.tolist()) if p in (b"", b"the 7 x")}
    assert found == {b"": 6000, b"the 7 x": 1}


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    random = np.random.default_rng(9)
    stems = ["".join(random.choice(list("abcé😀"), random.integers(1, 12))) for _ in range(80)]
    words = Counter()
    for stem in stems:
        words[stem] += int(random.choice([2, 30, 500]))
        for _ in range(3):
            at = random.integers(0, len(stem))
            words[stem[:at] + str(random.choice(["", "x", "a"])) + stem[at + random.integers(0, 2) :]] += int(random.integers(1, 30))
    words |= Counter({"aaaa": 3, "aaa": 40, "aa": 600, "l" * 5000: 2, "l" * 5001: 50, "only once": 1})
    words.pop("", None)
    rows = [(w, "n") for w, n in words.items() for _ in range(n)] + [(None, "n"), ("", "n")]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string")).collect()}
    known = {w: n for w, n in words.items() if n >= 2}
    near = {w: [v for v in known if one_edit_apart(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    forms = {w: v for w, v in best.items() if v and known[v] >= 10 * known[w]}
    assert got.keys() == known.keys()
    for word, r in got.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (known[word], len(near[word]), form, known.get(form), root)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    df = documents(spark, [("a", "en", "ÀBCdefgh1abcdefg-abcdef Straßenbahn"), ("a", "en", None)])
    assert sorted(r.word for r in spelling.words_of(df).where("doc_id = 0").distinct().collect()) == ["abcdefg", "straßenbahn", "Àbcdefgh"]


def test_query_of_mixture(spark, tmp_path, rows):
    df = documents(spark, rows)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.source_mixture(spark, str(tmp_path))
    assert got.columns == ["doc_id", "size", "source_size", "target", "taken"] and got.count() == df.count()
    total = got.agg(F.sum("taken"), F.sum("size")).first()
    assert abs(total[0] - 1.5 * total[1]) < 10
