"""Toxicity, urls, secrets and sharding on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pricelake.llm import secrets, sharding, toxicity, url_templates
from tests.llm.corpus import odd_texts, table, words


def test_block_max_index_finds_the_exact_nearest():
    rng = np.random.default_rng(1)
    draw = lambda: Counter(rng.zipf(1.3, rng.integers(0, 12))[:].clip(0, 49).tolist())
    counts = [draw() for _ in range(500)]
    index = toxicity.ExampleIndex(list(range(500)), [i % 2 for i in range(500)], [1.0] * 500, counts, rng.random(50) + 0.5)
    dense = np.zeros((500, 50))
    for i, c in enumerate(counts):
        f, v = index.vector(c)
        dense[i, f] = v
    for query in (draw() for _ in range(200)):
        f, v = index.vector(query)
        cosines = dense[:, f] @ v if len(f) else np.zeros(500)
        near, got = index.nearest(query, 7)
        assert np.allclose(got, [c for c in np.sort(cosines)[::-1][:7] if c > 0])
        assert np.allclose(cosines[near], got)


def test_toxicity_of_texts_held_out(spark):
    rng = random.Random(2)
    texts, labels = odd_texts(), []
    for i in range(len(texts), len(texts) + 600):
        text, toxic = words(rng, rng.randint(5, 80)), i % 4 == 0
        if toxic:
            text[rng.randrange(len(text))] = "insult" + rng.choice(["ing", "ed", "s", "", "able"])
        texts.append(" ".join(text))
        labels.append((i, int(toxic), "x"))
    docs = table(spark, texts)
    learned = spark.createDataFrame([r for r in labels if r[0] % 5] + [(None, 1, ""), (3, None, ""), (10**9, 1, "")], "doc_id long, toxic int, text string")
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, learned).collect()}
    assert len(rows) == len(texts) + 1 and all(0 <= r["score"] <= 1 for r in rows.values())
    assert all((rows[i]["score"] >= 0.5) == bool(toxic) for i, toxic, _ in labels)
    assert rows[1]["score"] < 0.5 and rows[1]["evidence"] == []
    assert all(e["toxic"] for e in rows[labels[1][0] // 4 * 4 + 4]["evidence"])
    assert {r["score"] for r in toxicity.score_toxicity(docs, learned.where("false")).collect()} == {0.0}


@pytest.mark.parametrize("url, host, path", [
    ("HTTPS://WWW.Example.ORG/a/b?x=://y#z", "www.example.org", "/a/b"), ("http://h.net", "h.net", ""), ("http://h.net?q/r", "h.net", ""),
    ("no scheme/x", "", ""), (None, "", ""), ("", "", ""), ("a://b://c/d", "b:", "//c/d"), ("x://É.com/é#/q", "É.com", "/é"),
])
def test_parts_of_urls(spark, url, host, path):
    urls = spark.createDataFrame([(url,)], "url string")
    row = urls.select(url_templates.host_of(urls.url).alias("h"), url_templates.path_of(urls.url).alias("p")).first()
    assert (row["h"], row["p"]) == (host, path)


def test_urls_without_a_rule_are_judged_by_their_template(spark):
    rules = {"bad.org/ads/": "block", "bad.org/ads/fine/": "allow", "good.org/": "allow"}
    urls = [f"http://www.bad.org/ads/{i}" for i in range(40)] + [f"http://xbad.org/ads/{i}" for i in range(9)]
    urls += [f"http://bad.org/ads/fine/{i}" for i in range(3)] + [f"http://good.org/{i}" for i in range(30)] + ["http://www.bad.org/ads", None, "", "http://www.bad.org/ads"]
    rows = url_templates.judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string"), rules).collect()
    by_id = {r["page_id"]: r for r in rows}
    assert len(rows) == len(urls)
    assert all(by_id[i]["rule"] == "bad.org/ads/" and by_id[i]["verdict"] == "block" for i in range(40))
    assert all(by_id[i]["rule"] is None and by_id[i]["verdict"] == "allow" for i in range(40, 49))
    assert all(by_id[i]["rule"] == "bad.org/ads/fine/" and by_id[i]["verdict"] == "allow" for i in range(49, 52))
    assert by_id[82]["template"] == "/ads" and by_id[83]["verdict"] == "allow"
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_hosts_without_labels_are_judged_by_the_same_template_elsewhere(spark):
    rules = {"org/ads/": "block", "org/news/": "allow"}
    urls = [f"http://h{h}.org/ads/{i}" for h in range(30) for i in range(6)] + [f"http://h0.org/news/{i}" for i in range(6)]
    start = len(urls)
    urls += [f"http://new.net/{part}/{i}" for part in ("ads", "news", "blog") for i in range(6)]
    rows = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    verdicts = [r["verdict"] for r in sorted(rows, key=lambda r: r["page_id"])[start:]]
    assert verdicts == ["block"] * 6 + ["allow"] * 12


def test_deep_branches_are_judged_apart(spark):
    deep = "org/a/b/c/d/"
    rules = {f"{deep}ads/": "block", f"{deep}news/": "allow"}
    urls = [f"http://h{h}.{deep}{part}/x/{i}" for part in ("ads", "news") for h in range(30) for i in range(6)]
    start = len(urls)
    urls += [f"http://new.net/a/b/c/d/{part}/x/{i}" for part in ("ads", "news") for i in range(6)] + ["http://lone.net/" + "z/" * 300]
    rows = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    late = sorted(rows, key=lambda r: r["page_id"])[start:]
    assert [r["verdict"] for r in late] == ["block"] * 6 + ["allow"] * 7
    assert late[0]["template"] == "/a/b/c/d/ads/x/*" and late[-1]["template"] == "/*" * 300


def known(text):
    """The known kinds by Python's own patterns."""
    found = []
    for number, (kind, (pattern, group, least)) in enumerate(secrets.KINDS.items()):
        found += [(m.start(), number, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_known_secrets_and_random_strings(spark):
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    random_strings = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(300)]  # made up for the test
    texts = odd_texts() + [f"é key {s} end" for s in random_strings]
    texts += [f"see path/to/some/page/number/{i}/index" for i in range(300)] + ["zzzzzzzzzzzzzzzz1111111111zzzzzzzzzzzzzz"] * 50
    made_up = ["password=", "Token: '", "api_key\"  = \"", "SECRET=token:", "secret=token=", "AKIA", "AKIAAKIA", "0123456789abcdef", "deadbeef", "=", " ", "😀", "x", "ABCDEFGHIJKLMN", "é"]
    texts += ["".join(rng.choice(made_up) for _ in range(rng.randint(1, 14))) for _ in range(600)]
    docs = table(spark, texts)
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[3] != "random"] == known(text), text[:200]
    start = len(odd_texts())
    taken = [any(s[3] == "random" for s in got[i]) or bool(known(texts[i])) for i in range(start, start + 650)]
    assert sum(taken[:300]) >= 240 and sum(taken[300:]) <= 15
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    for i, text in enumerate(texts):
        want, at = "", 0
        for s in got[i]:
            if s[0] >= at:
                want += text[at : s[0]] + "[secret]"
            at = max(at, s[2])
        assert masked[i] == (want + text[at:] if got[i] else text)
    assert secrets.find_secrets(docs.where("false")).count() == 0


def test_a_single_random_string_is_found(spark):
    secret = "q7Xv2LmB9/tRz4KdW8sYh3Jc"  # made up for the test
    ordinary = [
        "see path/to/some/page/number/17/index", "getUserByIdOrThrowException2", "ThisIsAVeryLongClassName42", "20230101-123456-00000001",
        "zzzzzzzzzzzzzzzz1111111111zzzzzzzzzzzzzz", "INVOICE_NUMBER_2023_FOR_CUSTOMER", "REFERENCENUMBER234567", "12345678901234567890123",
    ]
    docs = table(spark, [f"é key {secret} end", *ordinary])
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert got[0] == [(6, 3, 30, "random")]
    assert all(not [s for s in got[i] if s[3] == "random"] for i in range(1, len(ordinary) + 1))


def test_evidence_asked_grows_with_the_number_of_strings(spark):
    barely_random = "ej17j6tS7f5iSdbcelu6"  # made up for the test
    ordinary = "see path/to/some/page/number/17/index " * 10
    found = lambda others: secrets.find_secrets(table(spark, [barely_random, *[ordinary] * others])).where("doc_id = 0").first()["secrets"]
    assert [s["kind"] for s in found(1)] == ["random"]
    assert found(400) == []


def test_shards_hold_every_row_once_in_shuffled_order(spark, tmp_path):
    rng = random.Random(7)
    texts = odd_texts() + [" ".join(words(rng, 20)) for _ in range(2000)] + ["same text"] * 700
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id < 5"))
    sharding.write_shuffled(docs, f"{tmp_path}/a", 4, bucket_bytes=20_000)
    rows = sharding.with_slots(spark.read.parquet(f"{tmp_path}/a")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    for shard in range(4):
        own = sorted((r["slot"], r["doc_id"] or 0) for r in rows if r["shard"] == shard)
        assert [s for s, _ in own] == list(range(len(own))) and 500 < len(own) < 900
        ids = np.array([i for _, i in own], float)
        assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.15
    assert len({r["bucket"] for r in rows}) > 4
    grown = docs.select("doc_id", sharding.shard_of(docs.doc_id, 4, 17).alias("a"), sharding.shard_of(docs.doc_id, 5, 17).alias("b")).collect()
    assert all(r["a"] == r["b"] or r["b"] == 4 for r in grown)
    sharding.write_shuffled(docs, f"{tmp_path}/b", 4, bucket_bytes=20_000)
    again = sharding.with_slots(spark.read.parquet(f"{tmp_path}/b")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
