"""CSV export keeps spaces, quotes, NULL and empty text apart."""

import tempfile

from pyspark.sql import types as T

from costweave.sources.csv_io import read_csv, write_quoted_csv


def test_round_trip(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    rows = [(" ledger", 1.5), ("", 2.0), (None, None), ('say "hi"', -3.25), ("a,b\nc", 0.0)]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    write_quoted_csv(df, path)
    back = read_csv(spark, path, schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
