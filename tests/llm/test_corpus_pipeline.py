"""All stages of the corpus pipeline on made-up documents, and single columns of registered results."""

import random
import zlib

import corpus_pipeline
from pricelake.llm import encoding, queries
from tests.llm.corpus import tokenizer, words


def test_stages_keep_clean_documents_and_hide_secrets(spark, tmp_path):
    rng = random.Random(9)
    texts = {i: " ".join(words(rng, 60)) for i in range(300)}
    toxic = {i for i in texts if i % 5 == 0}
    for i in toxic:
        texts[i] += " insulting"
    texts[301] = texts[1] + " more"  # a near copy
    texts[302] = texts[2] + " password = 'madeupvalue12345'"  # made up for the test
    texts[303], texts[304] = None, ""
    del texts[2]
    rows = [(i, t, "en", "web", len(t or ""), "a column of that name") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(0, 300, 2) if i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    kept = {r["doc_id"]: r for r in kept.collect()}
    assert set(kept) == set(texts) - toxic - {301}
    assert "madeupvalue" not in kept[302]["text"] and kept[302]["text"].startswith(texts[302][:100]) and kept[302]["secrets"] == "a column of that name"
    assert kept[303]["text"] is None and kept[3]["text"] == texts[3]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(kept)


def test_registered_results_tell_ids_and_places(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", *(" ".join(words(rng, rng.randint(1, 900))) for _ in range(40))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    encoder = encoding.TextEncoder(encoding.read_tokenizer(tokenizer("byte_bpe_50k.json")))
    pieces = queries.packed_documents(spark, str(tmp_path)).collect()
    for i, text in enumerate(texts):
        ids, at = encoder.encode(text) + bytes(4), 0
        for r in sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"]):
            part = ids[4 * r["start"] : 4 * (r["start"] + r["length"])]
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(ids) // 4)
            at += r["length"]
        assert at == len(ids) // 4

    encoder, start = encoding.TextEncoder(encoding.read_tokenizer(tokenizer("word_bpe_49k.json"))), 0
    for r in queries.stored_token_ids(spark, str(tmp_path)).orderBy("doc_id").collect():
        ids = encoder.encode(texts[r["doc_id"]]) + (2).to_bytes(4, "little")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r["n_tokens"]

    shards = queries.sharded_documents(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in shards) == list(range(len(texts)))
    for r in shards:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text)) and r["grown_shard"] in (r["shard"], 8)
    for shard in range(8):
        slots = sorted(r["slot"] for r in shards if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_every_document_gets_a_shard(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "same text"), (4, "same text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shards = queries.sharded_documents(spark, str(tmp_path), shards=2)
    assert dict(shards.dtypes)["shard"] == "int"
    assert sorted((r["doc_id"], r["size"]) for r in shards.collect()) == [(1, 1), (2, 1), (3, 10), (4, 10)]
