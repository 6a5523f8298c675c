import corpus_pipeline


def test_each_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        path = corpus_pipeline.fresh_path(spark, "test")
        result.write.parquet(path)
        result = spark.read.parquet(path)
        if name != "packing":
            assert result.columns == docs.columns and result.dtypes == docs.dtypes
            docs = result
        counts.append(result.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert result.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_null_and_repeated_ids_lose_no_text(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    rows = [(None, texts["a"]), (None, texts["b"]), (4, texts["c"]), (4, texts["d"]), (4, texts["d"]), (9, texts["c"]), (None, texts["d"]), (2, texts["e"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts[n], i) for n, i in zip("abcde", (None, None, 4, 4, 2))]


def test_clean_texts_that_share_an_id_with_toxic_ones_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    shared = [r.doc_id for r in labels.where("toxic = 1").orderBy("doc_id").limit(3).collect()]
    clean = [(i, f"The river runs past the old mill, {i}.", "en", "web", 40) for i in shared]
    more = docs.union(spark.createDataFrame(clean, docs.schema))
    kept = corpus_pipeline.drop_toxic(spark, more, sf001)
    assert kept.where("text like 'The river runs past the old mill%'").count() == 3
    assert kept.count() < more.count()


def test_stages_keep_columns_whatever_their_names(spark, sf001):
    names = ["kept", "clean_text", "n_words", "row_digest", "_mixed_text", "size", "document", "score", "a.b"]
    places = ["mill", "bridge", "church", "market", "station", "school", "harbour", "forest"]
    text = " ".join(f"In year {i} the {a} stood near a new {b}." for i, (a, b) in enumerate(zip(places, places[::-1])))
    docs = spark.createDataFrame([(i, f"{text} Number {i} ends here.", "web", *names) for i in range(3)], ["doc_id", "text", "source", *names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, sf001).collect()
        assert rows and rows[0].__fields__ == docs.columns, name
        assert {tuple(row)[3:] for row in rows} == {tuple(names)}, name
