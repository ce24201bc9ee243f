"""Hard negatives, conversation tries and license scans against plain Python, on small made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from pricelake.llm import hard_negatives as hn
from pricelake.llm import license_scan
from pricelake.llm.prefix_trie import prefix_trie
from tests.llm.corpus import odd_texts, table


def mined_by_hand(rows, anchors):
    sound = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in sound)
    points = np.array([[int(np.floor(x * 256)) for x in r[1]] + [0] * (width - len(r[1])) for r in sound])
    out = set()
    for a in {r[0] for r in sound} & set(anchors):
        at = next(i for i, r in enumerate(sound) if r[0] == a)
        scores = points @ points[at]
        order = sorted((i for i in range(len(sound)) if sound[i][0] != a), key=lambda i: (-scores[i], sound[i][0]))
        alike, others = ([i for i in order if (sound[i][2] == sound[at][2]) == same] for same in (True, False))
        for p in alike[:5]:
            inside = [i for i in others if 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out |= {(a, sound[p][0], k, sound[i][0], scores[p], scores[i]) for k, i in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hn, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hn, "ANCHORS_PER_TASK", 15)
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (6, 20))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(0, 0.4, 20)], int(rng.choice([i % 6, 1]))) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3) for i in range(40)]  # equal vectors, so ties
    rows += [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")] * 20, 1), (403, rows[3][1], None), (None, rows[3][1], 1), (404, rows[4][1][:7], 2), (405, [0.0] * 20, 2), (406, [], 2)]
    anchors = [*range(0, 407, 9), 0, 404, 405, 999]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, task string, part int")
    got = hn.hard_negatives(vectors, spark.createDataFrame([(a, 1) for a in [*anchors, None]], "vec_id long, label int")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == mined_by_hand(rows, anchors)


def test_hard_negatives_without_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.hard_negatives(empty, empty).count() == 0


def test_the_index_leaves_out_weak_dimensions_and_finds_all():
    rng = np.random.default_rng(2)
    points = (rng.normal(0, 1, (400, 32)) * np.geomspace(1, 200, 32)).astype(int)
    queries = points[:20]
    for share in (0.9, 0.4, 0.05):
        least = share * (queries.astype(float) ** 2).sum(axis=1)
        query, row, score = hn.ThresholdIndex(points).search(queries, least)
        q, r = np.nonzero(queries @ points.T >= least[:, None])
        assert set(zip(query, row)) == set(zip(q, r)) and (score == (queries @ points.T)[query, row]).all()


def test_prefix_trie_equals_brute_force(spark):
    # Made-up chat turns; one conversation is longer than several rows of turn columns.
    rng = random.Random(3)
    said = ["hi", "hello there", None, "", "one two three", "ç é"]
    turns = [(c, t, rng.choice(["user", None]) if t else "user", rng.choice(said[: 2 + t % 4])) for c in range(60) for t in range(rng.randint(0, 5))]
    turns += [(c, t, "user", "long " * (t % 3)) for c in (70, 71, 72) for t in range(30 + c % 70)]
    turns += [(5, None, "user", "first of all"), (5, 1, "user", "again"), (5, 1, "user", "again"), (None, 1, "user", "of no conversation")]
    ids = [*range(62), 70, 71, 72]
    told = defaultdict(list)
    for c, t, role, text in turns:
        told[c].append((t is not None, t or 0, role or "", text or ""))
    ties = lambda x: (*x[:2], hashlib.md5(f"{len(x[2])}:{x[2]}{x[3]}".encode()).digest())
    whole = {c: tuple((r, s) for *_, r, s in sorted(told[c], key=ties)) for c in ids}

    members, below = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for c, v in whole.items():
        for d in range(len(v) + 1):
            members[v[:d]].append(c)
    parents = {n[:-1] for n in members if n}
    for n, own in members.items():
        words = len(n[-1][1].split()) if n else 0
        below[n[:-1] if n else None][0] += 1
        for d in range(len(n) + 1):
            below[n[:d]][1] += n not in parents
            below[n[:d]][2] += (len(own) - 1) * words
    expected = set()
    for n, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(whole[c]) == len(n))
        parent = min(members[n[:-1]]) if n else None
        expected.add((min(own), len(n), parent, len(own), *below[n], hashlib.sha256(ends.encode()).hexdigest()))
    table_ = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, block int")
    got = prefix_trie(table_, spark.createDataFrame([(c,) for c in [*ids, 3, None]], "conv_id long")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert prefix_trie(table_.where("false")).count() == 0


def test_license_phrases_and_notices(spark):
    filler = "und mit der Stadt " * 30
    texts = odd_texts() + [
        "Under the MIT  License!", "under_the-mit/license. x UNDER THE MIT LICENSE", "thunder the mit license", "cc by nc cc by nc", "cc by ncx",
        "a b.\nThis work is licensed under the GNU General Public License, version 3.\nc", "This work is under the license of the public, version 3",
        filler + "Licensed under the Apache License, Version 2.0 " + filler, "Released under the MİT License", "ap\nache license version 2 apache license version 2",
    ]
    docs = table(spark, texts)
    got = {r["doc_id"]: r["licenses"] for r in license_scan.find_licenses(docs).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(p, label) for phrase, label in license_scan.PHRASES.items() for p in range(len(words)) if words[p : p + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r["n_words"], r["n_phrases"], r["phrase_labels"]) == (len(words), len(places), sorted({label for _, label in places})), text
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None)), text
        assert set(r["phrase_labels"]) <= set(r["labels"]) and (r["score"] == 1 if places else 0 <= r["score"] <= 1)
    labels = [got[i]["labels"] for i in range(len(odd_texts()), len(texts))]
    assert labels == [["mit"], ["mit"], [], ["cc-by-nc"], [], ["gpl-3"], [], ["apache-2"], [], ["apache-2"]]
    assert license_scan.find_licenses(docs.where("false")).count() == 0
