"""The scalers as pipeline stages: fitted on train only, saved and loaded."""

from pyspark.ml import Pipeline, PipelineModel

from estateprep.operators.ml import ColumnRobustScaler, ColumnStandardScaler
from estateprep.operators.scale import fit_robust, fit_standard


def test_pipeline_matches_functions_and_round_trips(spark, scratch):
    rows = [(float(i % 7), float(i * 3 % 11), "train" if i % 5 else "test") for i in range(60)] + [(None, 1.0, "train")]
    df = spark.createDataFrame(rows, "a double, b double, split string")
    train = df.where("split = 'train'")
    pipe = Pipeline(stages=[ColumnRobustScaler(inputCols=["a"]), ColumnStandardScaler(inputCols=["b"])])
    model = pipe.fit(train)
    got = model.transform(df).orderBy("a", "b", "split").collect()
    expected_a = fit_robust(train, ["a"]).transform(df)
    expected = fit_standard(train, ["b"]).transform(expected_a).orderBy("a", "b", "split").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    model.write().overwrite().save(f"{scratch}/model")
    loaded = PipelineModel.load(f"{scratch}/model")
    again = loaded.transform(df).orderBy("a", "b", "split").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in got]


def test_assembled_arrays_become_vectors(spark):
    from estateprep.operators.scale import assemble_features, to_vector

    df = spark.createDataFrame([(1.0, None), (2.0, 3)], "a double, b int")
    vecs = df.select(to_vector(assemble_features(["a", "b"], "arr"))).collect()
    assert [list(r[0]) for r in vecs][1] == [2.0, 3.0]
    assert str(list(vecs[0][0])[1]) == "nan"
