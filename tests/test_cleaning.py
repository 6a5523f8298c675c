"""Master cleaning as functions and as a persisted ML pipeline."""

import os

from pyspark.ml import PipelineModel

from vendorscope.operators.cleaning import clean_suppliers, drop_if_present, keep_first, supplier_cleaning_pipeline
from vendorscope.sources.tables import load_suppliers


def test_keep_first_null_keys_and_absent_key(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), (5, 3, "c")], "k long, seq long, v string")
    rows = sorted(keep_first(df, ["k"], ["seq"]).collect(), key=lambda r: (r["k"] is not None, r["k"]))
    assert [tuple(r) for r in rows] == [(None, 1, "a"), (5, 3, "c")]
    assert keep_first(df, ["missing"], ["seq"]).count() == 3
    assert drop_if_present(df, "missing").columns == df.columns


def test_pipeline_equals_function_and_round_trips(spark, odd, scratch_dir):
    suppliers = load_suppliers(spark, f"{odd}/supplier_info.parquet", None)
    expected = sorted(tuple(r) for r in clean_suppliers(suppliers).collect())
    pipeline = supplier_cleaning_pipeline()
    assert sorted(tuple(r) for r in pipeline.transform(suppliers).collect()) == expected
    path = os.path.join(scratch_dir, "cleaning")
    pipeline.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    assert sorted(tuple(r) for r in reloaded.transform(suppliers).collect()) == expected
    assert "bin" not in reloaded.transform(suppliers).columns


def test_first_row_wins_even_when_copies_disagree(spark, odd):
    suppliers = load_suppliers(spark, f"{odd}/supplier_info.parquet", 144)
    kept = {r["supplier_id"]: r["row_seq"] for r in clean_suppliers(suppliers).collect()}
    smallest = {}
    for r in suppliers.collect():
        smallest[r["supplier_id"]] = min(smallest.get(r["supplier_id"], r["row_seq"]), r["row_seq"])
    assert kept == smallest
