import random

from revscore.llm.overlaps import benchmark_overlaps

rng = random.Random(5)
ITEM = [f"i{rng.randrange(900)}" for _ in range(40)]
CLEAN = [f"d{rng.randrange(900)}" for _ in range(200)]


def changed(words, every):
    return ["other" if i % every == every - 1 else w for i, w in enumerate(words)]


def test_finds_whole_partial_and_edited_passages_only(spark, documents):
    bench = spark.createDataFrame([(1, " ".join(ITEM)), (2, "too short for seeds"), (3, None)],
                                  "item_id long, text string")
    join = lambda words: " ".join(CLEAN[:90] + words + CLEAN[90:])
    docs = documents([
        (1, join(ITEM)), (2, join(changed(ITEM, 7)).upper()), (3, join(ITEM[10:26])),
        (4, " ".join(CLEAN)), (5, join(ITEM[:8])), (6, None), (7, ""), (8, "too short for seeds"),
        (1, join(ITEM)), (None, join(ITEM)), (9, " ".join(ITEM)), (10, join(changed(ITEM, 2)))])
    rows = {r.doc_id: r for r in benchmark_overlaps(docs, bench).collect()}
    assert sorted(rows) == [1, 2, 3, 8, 9]
    assert rows[1].similarity == 1 and rows[1].doc_word - rows[1].item_word == 90
    assert 0.8 <= rows[2].similarity < 1


def test_short_items_match_in_whole(spark, documents):
    sizes = (1, 3, 10, 11, 12, 14, 15)
    items = {n: [f"q{n}x{i}" for i in range(n)] for n in sizes}
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()],
                                  "item_id long, text string")
    docs = documents([(n, " ".join(CLEAN[:9] + w + CLEAN[9:12])) for n, w in items.items()]
                     + [(20, " ".join(items[10][:9])), (21, " ".join(CLEAN + items[14][:10]))])
    rows = benchmark_overlaps(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity, r.doc_word - r.item_word) for r in rows) == [
        (n, n, 1.0, 9) for n in sizes]


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(documents([(1, " ".join(ITEM))]), bench).count() == 0
    assert benchmark_overlaps(documents([]), documents([(1, " ".join(ITEM))])
                              .withColumnRenamed("doc_id", "item_id")).count() == 0
