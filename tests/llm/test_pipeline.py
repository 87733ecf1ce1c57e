import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_over_odd_documents(spark, data_root):
    import os
    folder = os.path.join(data_root, "odd")
    docs = pipeline.table(spark, folder, "documents")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, folder))
        sizes.append(docs.count())
        if name != pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes[1] > sizes[2] > sizes[3] == sizes[4] == sizes[5] > 0.7 * sizes[0]


def test_a_common_word_as_item_drops_nothing(spark, documents, tmp_path):
    """A one-word item and a whole question; only the document with the question goes."""
    question = "which of these four rivers is the longest one in the north"
    bench = spark.createDataFrame([(1, "yes"), (2, question)], "item_id long, text string")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(1, "yes it is"), (2, f"so {question} yes"), (3, "no"), (4, None)])
    kept = pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] and kept.columns == docs.columns


def test_empty_tables_and_rows_without_ids(spark, documents, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(None, "the cat sat on the mat"), (None, None), (4, "a dog ran to the house"),
            (4, "a dog ran to the house"), (5, "a dog ran to the house"), (6, ""), (7, long)]
    for name, made, kept in (("none", [], []), ("some", rows, [None, None, 4, 4, 7])):
        folder = tmp_path / name
        documents(made, "en").write.parquet(f"{folder}/documents.parquet")
        spark.read.parquet(f"{tmp_path}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
        found = pipeline.run(spark, str(folder)).collect()
        assert sorted((r.doc_id for r in found), key=lambda i: (i is not None, i)) == kept
