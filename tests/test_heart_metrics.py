import pytest


def test_split_independent_of_partitioning(spark, odd):
    from tessera.operators.ordering import split_by_rank
    raw = spark.read.parquet(f"{odd}/heart_exams.parquet")
    a = split_by_rank(raw, ["target"], 0.2, 42).where("part = 'test'")
    b = split_by_rank(raw.repartition(7), ["target"], 0.2, 42).where("part = 'test'")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
