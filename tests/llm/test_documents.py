"""The document operators against plain Python, on small tables with odd rows."""

import hashlib
import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from motiflane.llm import exact_dedup, fingerprints, language_id, language_model, license_scan, near_dedup, quality, sharding, source_mixing
from motiflane.llm.recurrent import RecurrentModel

# Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row string, size long, key string, n long"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = words(1, 3000)
    near = words(2, 200)
    return [
        None, "", "   ", "one", "One", "É one", "é one", long, long.upper(), long + " end", near, near + " more", near, words(3, 80) + ". " + words(4, 90),
        "Apache License, and MIT license; mit License", "a b", "A B",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "en", ["s1", "s2", None][i % 3], "x", 1, "k", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_equal_texts(docs, texts):
    rows = {r.doc_id: r for r in exact_dedup.find_equal_texts(docs).collect()}
    norm = {i * 3: (t or "").translate(LOWER) for i, t in enumerate(texts)}
    for i, text in norm.items():
        same = [j for j, other in norm.items() if other == text]
        r = rows[i]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())


def test_edited_texts_and_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        third = len(text) // 3
        assert rows[i * 3].edited_text == text[: len(text) - third] + plain[i - 1][:third]
        assert 0 <= rows[i * 3].near_edited <= 1
    assert rows[30].sketch == rows[36].sketch
    assert (rows[36].near_next, rows[39].near_next) == (1, 0)  # the next text of one holds it, that of the other is unrelated


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").encode().lower().split()
        sets[i * 3] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    rows = near_dedup.group_near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_edits_of_one_original_equal_brute_force(spark):
    rng, original = random.Random(7), words(5, 240).split()
    family = []
    for i in range(60):
        edited = list(original)
        for at in rng.sample(range(len(edited)), rng.randrange(1, 12)):
            edited[at] = f"edit{rng.randrange(50)}"
        family.append(edited)
    sets = [{tuple(w[j : j + 3]) for j in range(len(w) - 2)} for w in family]
    reach = list(range(len(sets)))
    links = [(a, b) for a in reach for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    assert links and len(set(reach)) > 10
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(family)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(table, 3, 85).collect()} == dict(enumerate(reach))


def test_parity_differs_in_no_more_bits_than_shingles():
    rng = np.random.default_rng(3)
    for n in (0, 1, 40, 5000):
        a, b = (np.unique(rng.integers(0, 3 * n + 1, n).astype(np.uint64)) for _ in range(2))
        bits = sum(int(x).bit_count() for x in (near_dedup.cell_parity(a) ^ near_dedup.cell_parity(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_mix_comes_near_its_targets(docs):
    rows = source_mixing.words_taken(docs, block_words=16).collect()
    assert all(r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-6


def test_longest_groups_first(docs, texts):
    assert sharding.longest_first([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == [("a", 0), ("b", 1), ("c", 1), ("d", 0)]
    rows = sharding.assign_shards(docs, 3).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[30] == shard[36] and shard[0] == shard[3]
    for one in set(shard.values()):
        assert sorted(r.slot for r in rows if r.shard == one) == list(range(sum(r.shard == one for r in rows)))


def test_license_places(docs):
    row = next(r for r in license_scan.label_documents(docs).collect() if r.doc_id == 42)
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (7, 3, 0, 5, "apache,mit")


def test_word_counts_and_model_probabilities(docs, texts):
    rows = language_model.score_documents(docs).collect()
    tokens = {i * 3: (t or "").encode().lower().split() + [b" "] for i, t in enumerate(texts)}
    seen = Counter(w for r in rows if not r.held_out for w in tokens[r.doc_id])
    n, v = sum(seen.values()), len(seen)
    for r in rows:
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in tokens[r.doc_id]))
        assert r.score < 0 and r.n_known == sum(w in seen for w in tokens[r.doc_id])
    again = {r.doc_id: r.score for r in language_model.score_documents(docs).collect()}
    assert again == {r.doc_id: pytest.approx(r.score) for r in rows}


def test_recurrent_model_learns_and_sums_to_one():
    model = RecurrentModel(np.array([5.0, 5, 5, 5, 5]), end=4)
    stream = np.tile([0, 1, 2, 3, 4], 4000)
    text = np.array([0, 1, 2, 3, 4] * 30)
    before = model.score([text])[0]
    model.train(stream)
    assert model.score([text, text[:5]])[0] > before / 2
    assert sum(np.exp(model.score([np.array([w])])[0]) for w in range(5)) == pytest.approx(1, abs=1e-4)


def test_languages_and_quality_on_made_up_text(spark):
    # Texts made up for this test: two invented languages, and junk with signs after each word.
    rng = random.Random(5)
    say = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(60))
    rows = [(i, say(["ka", "ro", "mi"] if i % 2 else ["sch", "ein", "ung"]), "ab"[i % 2], i % 5 != 0) for i in range(300)]
    rows = [(i, t if good else t.replace(" ", "%% "), lang, int(good)) for i, t, lang, good in rows] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert found[None].lang_pred == "und"
    assert sum(found[i].lang_pred == "ab"[i % 2] for i in range(300) if found[i].held_out) >= 0.95 * sum(found[i].held_out for i in range(300))
    kept = {r.doc_id: r.kept for r in quality.resample(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    assert sum(kept[i] == (i % 5 != 0) for i in range(300)) >= 290


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (exact_dedup.find_equal_texts, fingerprints.fingerprint_documents, near_dedup.group_near_duplicates, source_mixing.words_taken,
                     sharding.assign_shards, license_scan.label_documents, language_model.score_documents, language_id.identify_languages):
        assert operator(none).count() == 0
    assert quality.resample(none, none.selectExpr("doc_id", "1 quality")).count() == 0
