"""Spelling variants, collocations and source mixes against plain Python.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import spelling
from vigil.llm.collocations import collocations
from vigil.llm.mixing import earlier_slots, mix_sources
from vigil.llm.spelling import spelling_variants
from vigil.llm.tries import PhraseTrie

#: ``n``, ``word`` and ``rank`` stand for columns that a caller's table has anyway.
SCHEMA = "doc_id long, text string, source string, lang string, n int, word string, rank int"


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    stems = ["".join(pick.choices("abcé", k=k)) for k in (5, 5, 6, 6, 7, 9) for _ in range(12)] + ["en", "es", "Zoë", "x" * 3000, "x" * 2999]
    some = lambda n: "".join(w + pick.choice([" "] * 8 + [", ", ".\n", "\t"]) for w in pick.choices(stems, k=n))
    texts = [*(some(pick.randrange(200)) for _ in range(40)), "New York City " * 30, "in New York City, " * 30, "hello " * 3 + "hallo " * 9 + "halloo " * 30, "", None, " \n. ", some(3000)]
    texts += texts[:3]
    return [(i, t, pick.choice(["a", "b", "B", None, "c"]), pick.choice(["en", "es", None]), i, "w", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


@pytest.mark.parametrize("block", [256, 4])
def test_spelling_variants_equal_brute_force(spark, documents, rows, block, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", block)
    seen = Counter(w for _, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", low(t)))
    words = {w: n for w, n in seen.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and words[v] >= 1.2 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling_variants(documents, min_ratio=1.2).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == {
        w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    assert len(found) == len(words) and any(form[v] for v in form.values() if v)
    assert spelling_variants(documents.limit(0)).count() == 0


@pytest.mark.parametrize(("count", "length", "words"), [(1, 1, 1), (3000, 2, 70), (4000, 3, 500), (0, 2, 1)])
def test_trie_finds_every_phrase(count, length, words):
    random_numbers = np.random.default_rng(1)
    hashed = lambda shape: random_numbers.integers(0, words, shape).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    phrases, text = np.unique(hashed((count, length)), axis=0), hashed(20000)
    number = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    assert PhraseTrie(phrases).found(text).tolist() == [number.get(tuple(text[i : i + length].tolist()), -1) for i in range(len(text))]


@pytest.mark.parametrize("most_phrases", [1 << 21, 40])
def test_collocations_equal_brute_force(documents, rows, most_phrases):
    counts, totals, expected = defaultdict(Counter), Counter(), []
    for _, text, _, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", low(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= 5}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and found[p[i:j]] <= a}
        weakest = lambda p, a: min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
        scores = [(*weakest(p, a), p, a) for p, a in often.items() if p not in inside]
        best = sorted((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]) for score, k, p, a in scores)[:50]
        expected += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(best)]
    found = collocations(documents, min_count=5, most_results=50, most_phrases=most_phrases).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and any(r.phrase == "new york city" for r in found)
    assert collocations(documents.limit(0)).count() == 0


def test_collocation_scores_stay_exact_beyond_64_bits(spark):
    from vigil.llm.collocations import scored

    big = 3_000_000_000_000
    phrases = spark.createDataFrame([("en", ["a", "b"], big - 1), ("en", ["a"], big), ("en", ["b"], big + 7)], "lang string, words array<string>, n long")
    totals = spark.createDataFrame([("en", 9 * big)], "lang string, n long")
    assert scored(phrases, totals).first().score == 1000 * (big - 1) * 9 * big // (big * (big + 7))


def test_slots_of_a_source_are_ranked(spark):
    for bits, begin, end in ((1, 0, 2), (4, 3, 11), (7, 42, 65)):
        slot = lambda point: int(f"{point:0{bits}b}"[::-1], 2)
        found = spark.range(begin, end).select("id", earlier_slots(F.col("id"), F.lit(begin), F.lit(end), bits).alias("rank")).collect()
        assert all(r.rank == sum(slot(p) < slot(r.id) for p in range(begin, end)) for r in found)


def test_mix_takes_targets_in_even_turns(spark, documents, rows):
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), ("B", 1.0), (None, 5.0), ("nowhere", 9.0)], "source string, weight double")
    found = mix_sources(documents, weights, block_words=16).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes and len(found) == len(rows)
    target, own, taken, slots = {}, Counter(), Counter(), defaultdict(list)
    for r in found:
        target[r.source] = r.target
        own[r.source] += r["size"]
        covered = Counter(w for p in r.places for w in range(p.start, p.start + p.n_words))
        assert max(covered, default=-1) < r["size"] and max(covered.values(), default=0) <= 2
        taken[r.source] += covered.total()
        for place in r.places:
            slots[place.slot].append((r.source, place.n_words))
    assert target["c"] == taken["c"] == 0
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 2 * own[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(own.values()))
    assert all(len({s for s, _ in parts}) == 1 and sum(n for _, n in parts) <= 16 for parts in slots.values())
    # Half of the slots hold about half of each source.
    early = Counter(slots[s][0][0] for s in sorted(slots)[: len(slots) // 2])
    every = Counter(parts[0][0] for parts in slots.values())
    assert all(abs(early[s] - every[s] / 2) <= 3 for s in every)
    assert sorted(map(str, mix_sources(documents.repartition(5), weights, block_words=16).collect())) == sorted(map(str, found))
    assert mix_sources(documents.limit(0), weights).count() == 0
