"""Document fingerprints when the files are split differently from one scan to the next."""

from churnwise.llm import queries


def test_fingerprints_do_not_depend_on_how_files_are_split(spark, work_dir, monkeypatch):
    # Made-up texts, in files of many row groups.
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> hash(id, i))) AS text")
    docs.repartition(3, "doc_id").write.option("parquet.block.size", 20_000).parquet(f"{work_dir}/documents.parquet")
    expected = sorted(map(tuple, queries.document_fingerprints(spark, work_dir).collect()))
    store = queries.store

    def store_then_split(df, name):
        stored = store(df, name)
        spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
        return stored

    monkeypatch.setattr(queries, "store", store_then_split)
    try:
        got = sorted(map(tuple, queries.document_fingerprints(spark, work_dir).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 3000
    assert got == expected
