from pyspark.sql import functions as F

from flowforest.functions.columns import hash_fraction_bucket
from flowforest.operators import splits
from flowforest.plans import flow_jobs


def test_hash_bucket_example(spark):
    df = spark.range(1, 2).select(hash_fraction_bucket(F.col("id"), 2024).alias("h"))
    assert df.collect()[0]["h"] == 3609913602


def test_random_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "record_id")
    a = splits.with_split_side(df.repartition(1)).collect()
    b = splits.with_split_side(df.repartition(13)).collect()
    assert sorted(a) == sorted(b)
    share = sum(r.side == "train" for r in a) / len(a)
    assert 0.72 < share < 0.78


def test_holdout_partitions_the_input(spark):
    df = spark.createDataFrame([(i, i % 15) for i in range(300)] + [(999, None)], "record_id long, GT int")
    test = splits.isolate_classes(df)
    train = splits.holdout_remainder(df)
    assert test.count() + train.count() == df.count()
    assert test.join(train, "record_id").count() == 0
    assert {r.GT for r in test.collect()} == {7, 10, 11}


def test_no_match_leaves_everything_for_training(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)], "record_id long, GT int")
    train, test = splits.split_dataset(df, "pbp")
    assert train.count() == 10 and test.count() == 0


def test_keyword_is_matched_exactly(spark):
    df = spark.createDataFrame([(i, i % 15) for i in range(100)], "record_id long, GT int")
    for keyword in ("PBP", " pbp", "", None):
        assert splits.split_mode_sides(df, keyword).select("mode").distinct().collect()[0][0] == "random"


def test_smallest_by_is_exact(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20011).alias("record_id"))
    got = [r.record_id for r in splits.smallest_by(df, 1234).collect()]
    want = sorted(r.record_id for r in df.collect())[:1234]
    assert sorted(got) == want
    assert splits.smallest_by(df, 10 ** 6).count() == 20000


def test_smallest_by_takes_exactly_n_of_repeated_extreme_and_missing_ids(spark):
    ids = [-(2**63), -7, -7, -7, 0, 3, 3, 2**63 - 1, None]
    df = spark.createDataFrame([(i,) for i in ids], "record_id long")
    whole = sorted(i for i in ids if i is not None)
    for n in range(len(ids) + 1):
        assert sorted(r.record_id for r in splits.smallest_by(df, n).collect()) == whole[:n]
    assert splits.smallest_by(df.limit(0), 3).count() == 0


def test_class_counts_include_editions_without_held_out_rows(spark):
    df = spark.createDataFrame([(1, "a", 7), (2, "a", 10), (3, "b", 0)], "record_id long, dataset string, GT int")
    got = {r.dataset: tuple(r)[1:] for r in splits.class_counts(df).collect()}
    assert got == {"a": (1, 1, 0, 2), "b": (0, 0, 0, 0)}


def test_sides_by_class_name_survive_a_missing_label(spark, scratch, data_root):
    """Without 'Bot' every later code shifts by one, but the held-out classes stay the same."""
    flows = spark.read.parquet(f"{data_root}/sf0.001/flow_records.parquet")
    flows.filter("label != 'Bot'").write.parquet(f"{scratch}/flow_records.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/attack_classes.parquet").write.parquet(f"{scratch}/attack_classes.parquet")
    sides = flow_jobs.holdout_by_class_name(spark, scratch)
    held_out = {r.label for r in sides.filter("side = 'test'").select("label").distinct().collect()}
    assert held_out == {"PortScan", "SSH-Patator", "FTP-Patator"}


def test_label_conflicts_group_equal_features_with_different_labels(spark, data_root):
    found = flow_jobs.label_conflicts(spark, f"{data_root}/sf0.01").collect()
    assert all(len(r.labels) == len(r.record_ids) > 1 and r.first_record_id == min(r.record_ids) for r in found)
    assert all(r.labels == sorted(set(r.labels)) for r in found)
