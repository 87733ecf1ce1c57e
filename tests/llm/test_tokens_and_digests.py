import numpy as np

from revscore.llm import bucket_digest, encoding, token_lengths, token_shards


def test_perfect_hash_finds_every_key_and_rejects_others():
    keys = np.unique(np.random.default_rng(2).integers(-2**62, 2**62, 3000))
    row = token_shards.pack(keys, [np.array([i, i + 1]) for i in range(len(keys))], 4)
    block = token_shards.Block(row)
    assert block.find(keys).tolist() == list(range(len(keys)))
    assert (block.find(keys + 1) >= 0).mean() < 0.001
    assert block.document(17).tolist() == [17, 18]


def test_shards_round_trip(spark, documents, tokenizer_file, tmp_path):
    rows = [(5, "five words are in here"), (-3, None), (9, ""), (None, "no key"), (5, "again"),
            *((i, f"text {i}") for i in range(100, 2500))]
    token_shards.write_shards(documents(rows), str(tmp_path / "s"), tokenizer_file, end_id=2)
    blocks = spark.read.parquet(str(tmp_path / "s"))
    got = token_shards.read_documents(blocks).orderBy("start").collect()
    assert [r.key for r in got] == sorted(i for i, _ in rows if i is not None)
    ends = np.cumsum([len(r.ids) // 4 for r in got])
    assert [r.start for r in got] == [0, *ends[:-1]]
    plain = {r.doc_id: r.ids for r in encoding.encode(documents(rows), tokenizer_file).collect()}
    assert all(r.ids == plain[r.key] + b"\x02\0\0\0" for r in got if r.key != 5)
    found = token_shards.look_up(blocks, [100, 5, 77]).collect()
    assert sorted(r.key for r in found) == [5, 5, 100]


def test_length_histogram_equals_plain_sums(spark):
    lengths = [0, 3, 3, 7, 20]
    rows = spark.createDataFrame([(bytes(4 * n),) for n in lengths[1:]] + [(None,)], "ids binary")
    histogram = token_lengths.length_histogram(rows)
    for r in histogram.collect():
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.docs_over == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths) and r.tokens_total == 33
    cut = {r.context: r.tokens for r in token_lengths.tokens_within(histogram, [5, 100]).collect()}
    assert cut == {5: 16, 100: 33}
    assert token_lengths.length_histogram(rows.limit(0)).count() == 0


def test_likeness_falls_with_edits(documents):
    text = " ".join(f"word{i * 7919 % 1000}" for i in range(400))
    other = " ".join(f"thing{i * 104729 % 997}" for i in range(400))
    prints = [bucket_digest.fingerprint(t) for t in (text, text + " end", text[:2400] + other[:800],
                                                      other, "", "a")]
    apart = bucket_digest.differences([prints[0]] * 6, prints).tolist()
    assert apart[0] == 0 < apart[1] < apart[2] < apart[3] and max(apart) <= bucket_digest.MOST
    rows = bucket_digest.add_fingerprints(documents([(1, None), (2, "")]), "text", "f")
    assert {r.n for r in bucket_digest.add_likeness(rows, "f", "f", "n").collect()} == {1.0}


def test_one_pass_gives_several_fingerprints(documents):
    rows = documents([(1, "some words"), (2, None), (3, "12")]).selectExpr("doc_id", "text", "concat(text, '!') AS other")
    rows = bucket_digest.add_fingerprints(rows, "text", "f", ("other", "g"))
    rows = bucket_digest.add_likeness(rows, "f", "g", "near", ("g", "g", "same"))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2
    for r in rows.collect():
        f, g = (bucket_digest.fingerprint(t or "") for t in (r.text, r.other))
        assert (r.f, r.g, r.same) == (f, g, 1.0)
        assert r.near == 1 - bucket_digest.differences([f], [g])[0] / bucket_digest.MOST
