"""Near-duplicate texts and vectors, and nearest vectors, against comparing everything with everything."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from pricelake.llm.components import connected_components
from pricelake.llm.embedding_links import linked_vectors
from pricelake.llm.graph_index import nearest_vectors
from pricelake.llm.near_duplicates import near_duplicates
from tests.llm.corpus import odd_texts, table, words


def lowest_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 420)] + [(7, 7), (None, 3)]
    links += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(250)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == lowest_reachable({x for link in real for x in link}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} if found else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_documents(spark, percent):
    rng = random.Random(4)
    texts = odd_texts()
    for size, copies in ((400, 60), (60, 20), (8, 5), (3, 4)):
        original = words(rng, size)
        texts += [" ".join(original).upper().replace("É", "é")] * 3
        for _ in range(copies):
            changed = list(original)
            for _ in range(rng.randint(0, max(1, size // 30))):
                changed[rng.randrange(size)] = "changed"
            texts.append("\t".join(changed))
    texts += [" ".join(words(rng, rng.randint(1, 200))) for _ in range(100)]
    rows = near_duplicates(table(spark, texts), percent=percent).collect()
    sets = [shingles(t) for t in texts]
    pairs = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    low = lowest_reachable(range(len(texts)), pairs)
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) + 1 and got[None]["component_id"] is None and got[None]["kept"]
    for i in range(len(texts)):
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(sets[i]), low[i], low[i] == i), i
    assert near_duplicates(table(spark, []).where("false")).count() == 0


def test_corpus_keeps_one_of_two_texts_with_four_fifths_in_common(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(40):
        original = words(rng, 104)
        texts += [" ".join(original), " ".join(original[:-11] + ["changed"] * 11)]
    alike = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in zip(texts[::2], texts[1::2])]
    assert all(0.8 <= s < 0.85 for s in alike)
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, texts).where("doc_id is not null"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, len(texts), 2))


ODD_VECTORS = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


def vector_rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    near = [c + rng.standard_normal(16) * 0.05 for c in centres for _ in range(6)]
    flat = [v.astype(np.float32).tolist() for v in [*centres, *near, *[centres[0]] * 30]]
    return [(i, v, i % 3 if i % 17 else None, "x") for i, v in enumerate(flat + ODD_VECTORS)]


def usable(v):
    return v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)


def test_linked_vectors(spark):
    rows = vector_rows()
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")).collect()}
    sound = [(i, np.array(v, float), l) for i, v, l, _ in rows if usable(v) and l is not None]
    pairs = [
        (i, j) for i, v, l in sound for j, w, m in sound
        if i < j and l == m and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98
    ]
    links = {i: 0 for i, *_ in rows}
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    assert sum(links.values()) > 100
    # Codes find nearly all links, and none that isn't one.
    assert all(got[i]["n_links"] <= n for i, n in links.items())
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * sum(links.values())
    low = lowest_reachable(links, pairs)
    assert sum(got[i]["component_id"] == low[i] for i in links) >= 0.98 * len(links)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_no_usable_vectors(spark):
    odd = spark.createDataFrame([(i, v, 1) for i, v in enumerate(ODD_VECTORS)], "vec_id long, embedding array<float>, label int")
    assert [r["n_links"] for r in linked_vectors(odd).collect()] == [0] * len(ODD_VECTORS)
    assert nearest_vectors(odd, odd).count() == 0
    assert nearest_vectors(odd.where("false"), odd.where("false")).count() == 0


def test_nearest_vectors(spark):
    rows = vector_rows()
    vectors = spark.createDataFrame(rows + rows[:5], "vec_id long, embedding array<float>, label int, shard string")
    found = nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=10, shard_rows=150).collect()
    sound = {i: np.array(v, float) for i, v, *_ in rows if usable(v)}
    hits = total = 0
    for q in (i for i in sound if i % 10 == 0):
        true = sorted((float(np.linalg.norm(sound[q] - v)), i) for i, v in sound.items() if i != q)[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(s - np.linalg.norm(sound[q] - sound[i])) < 1e-12 for _, i, s in own)
        hits += len({i for _, i in true} & {i for _, i, _ in own})
        total += 10
    assert hits >= 0.95 * total


def test_pairs_close_to_the_limit_are_linked_whatever_the_length(spark):
    rng = np.random.default_rng(6)
    for width in (8, 16, 64):
        first = rng.normal(0, 1, (400, width))
        first /= np.linalg.norm(first, axis=1, keepdims=True)
        aside = rng.normal(0, 1, first.shape)
        aside -= (aside * first).sum(axis=1, keepdims=True) * first
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        second = 0.981 * first + np.sqrt(1 - 0.981**2) * aside
        rows = [(i, v.tolist(), i % 400) for i, v in enumerate(np.concatenate((first, second)))]  # each pair has a label of its own
        got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("n_links = 1").count()
        assert got >= 0.97 * len(rows), width


def test_vectors_of_each_length_have_neighbours(spark):
    rng = np.random.default_rng(8)
    points = [rng.normal(0, 1, 6 if i % 4 else 9) for i in range(400)]
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(points)], "vec_id long, embedding array<double>, width int")
    found = {}
    for r in nearest_vectors(rows, rows.where("vec_id < 12"), k=3).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert len(found) == 12
    right = 0
    for q, near in found.items():
        alike = [i for i, v in enumerate(points) if i != q and len(v) == len(points[q])]
        right += len(set(near) & set(sorted(alike, key=lambda i: np.linalg.norm(points[i] - points[q]))[:3]))
    assert right >= 0.9 * 36
