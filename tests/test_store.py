"""Feature tables: upsert, delete, partition handling and scans."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import types as T

from cardsight.sources.feature_store import MAX_CHANGE_FOLDERS, FeatureStore, TableNotFound, TableSpec

SCHEMA = T.StructType([T.StructField("cc_num", T.LongType()), T.StructField("datetime", T.TimestampType()),
                       T.StructField("v", T.DoubleType()), T.StructField("part", T.StringType())])
SPEC = TableSpec(name="t", version=1, primary_key=("cc_num",), event_time="datetime", partition_key="part")


def ts(h):
    return dt.datetime(2024, 1, 1, h)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def content(store):
    return sorted(tuple(r) for r in store.scan("t", 1).collect())


def test_upsert_replace_and_replay(spark, scratch):
    store = FeatureStore(spark, scratch)
    store.upsert(SPEC, rows(spark, [(1, ts(1), 1.0, "a"), (1, ts(2), 2.0, "a"), (2, ts(1), 3.0, "b")]))
    batch = rows(spark, [(1, ts(2), 20.0, "a"), (3, ts(1), 4.0, None)])
    store.upsert(SPEC, batch)
    once = content(store)
    store.upsert(SPEC, batch)
    assert content(store) == once
    assert (1, ts(2), 20.0, "a") in once and (1, ts(2), 2.0, "a") not in once
    assert (3, ts(1), 4.0, None) in once and len(once) == 4


def test_key_moving_partition_leaves_old_one(spark, scratch):
    store = FeatureStore(spark, scratch)
    spec = TableSpec(name="t", version=1, primary_key=("cc_num",), partition_key="part")
    schema = T.StructType([T.StructField("cc_num", T.LongType()), T.StructField("part", T.StringType())])
    store.upsert(spec, spark.createDataFrame([(1, "visa"), (2, "mastercard")], schema))
    store.upsert(spec, spark.createDataFrame([(2, "visa")], schema))
    got = sorted(tuple(r) for r in store.scan("t", 1).collect())
    assert got == [(1, "visa"), (2, "visa")]
    assert not any(p.startswith("part=mastercard") for p in
                   [f.split("/")[-2] for f in store.scan("t", 1).inputFiles()])


def test_delete_twice_and_emptied_partition(spark, scratch):
    store = FeatureStore(spark, scratch)
    store.upsert(SPEC, rows(spark, [(1, ts(1), 1.0, "a"), (2, ts(1), 2.0, "b")]))
    ids = spark.createDataFrame([(2, ts(1)), (None, ts(1)), (1, None)], "cc_num long, datetime timestamp")
    store.delete(SPEC, ids)
    store.delete(SPEC, ids)
    assert content(store) == [(1, ts(1), 1.0, "a")]


def test_missing_table_is_an_error(spark, scratch):
    store = FeatureStore(spark, scratch)
    with pytest.raises(TableNotFound):
        store.scan("never_written", 1)


def test_descriptions_travel_with_the_data(spark, scratch):
    store = FeatureStore(spark, scratch)
    spec = TableSpec(name="t", version=1, primary_key=("cc_num",), event_time="datetime", partition_key="part",
                     description="demo", column_descriptions={"v": "a value"})
    store.upsert(spec, rows(spark, [(1, ts(1), 1.0, "a")]))
    assert store.spec("t", 1).description == "demo"
    back = spark.read.parquet(store.table_path("t", 1))
    assert back.schema["v"].metadata.get("comment") == "a value"


def test_partition_derived_from_identity(spark, scratch):
    """With the partition a function of the identity, upserts and deletes touch
    only the partitions of the incoming identities; results are the same."""
    spec = TableSpec(name="t", version=1, primary_key=("cc_num",), event_time="datetime", partition_key="part",
                     partition_expr="date_format(datetime, 'yyyy-M')")
    store = FeatureStore(spark, scratch)
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    store.upsert(spec, rows(spark, [(1, jan, 1.0, "2024-1"), (1, feb, 2.0, "2024-2"), (2, feb, 3.0, "2024-2")]))
    store.upsert(spec, rows(spark, [(1, feb, 20.0, "2024-2")]))
    store.upsert(spec, rows(spark, [(1, feb, 20.0, "2024-2")]))
    ids = spark.createDataFrame([(1, jan)], "cc_num long, datetime timestamp")
    store.delete(spec, ids)
    store.delete(spec, ids)
    assert content(store) == [(1, feb, 20.0, "2024-2"), (2, feb, 3.0, "2024-2")]


def test_update_description_keeps_the_rows(spark, scratch):
    store = FeatureStore(spark, scratch)
    store.upsert(SPEC, rows(spark, [(1, ts(1), 1.0, "a")]))
    new = store.update_description(SPEC, "v", "a new meaning")
    assert store.spec("t", 1).column_descriptions["v"] == "a new meaning" == new.column_descriptions["v"]
    assert content(store) == [(1, ts(1), 1.0, "a")]


def test_unpartitioned_upsert_keeps_spec_and_rows(spark, scratch):
    spec = TableSpec(name="t", version=1, primary_key=("cc_num",))
    for first in (1, 2, 3):  # a new store object each time, as in separate runs
        FeatureStore(spark, scratch).upsert(spec, spark.createDataFrame([(first, "x"), (first + 1, "y")], "cc_num long, v string"))
    assert content(FeatureStore(spark, scratch)) == [(1, "x"), (2, "x"), (3, "x"), (4, "y")]


def test_partition_emptied_by_a_later_run_leaves_the_list(spark, scratch):
    FeatureStore(spark, scratch).upsert(SPEC, rows(spark, [(1, ts(1), 1.0, "a"), (2, ts(1), 2.0, "b")]))
    later = FeatureStore(spark, scratch)
    later.delete(SPEC, spark.createDataFrame([(2, ts(1))], "cc_num long, datetime timestamp"))
    assert content(later) == [(1, ts(1), 1.0, "a")]
    assert [p.partition for p in later.parts("t", 1)] == ["part=a"]
    later.delete(SPEC, spark.createDataFrame([(1, ts(1))], "cc_num long, datetime timestamp"))
    assert later.parts("t", 1) == [] and content(later) == []


def test_broken_off_write_is_never_seen(spark, scratch):
    store = FeatureStore(spark, scratch)
    store.upsert(SPEC, rows(spark, [(1, ts(1), 1.0, "a")]))
    # Files of a write that ended before its list was published.
    rows(spark, [(9, ts(1), 9.0, "a")]).write.partitionBy("part").parquet(f"{scratch}/t/v1/write=2")
    assert content(store) == [(1, ts(1), 1.0, "a")]
    store.insert(SPEC, rows(spark, [(2, ts(1), 2.0, "a")]))
    assert content(store) == [(1, ts(1), 1.0, "a"), (2, ts(1), 2.0, "a")]


def test_partition_values_with_special_characters(spark, scratch):
    store = FeatureStore(spark, scratch)
    odd = ["a b", "x/y:z", "50%", "é", "", None, "[1]", "2024-06-03 00:00:00"]
    store.upsert(SPEC, rows(spark, [(i, ts(1), 1.0, v) for i, v in enumerate(odd)]))
    store.upsert(SPEC, rows(spark, [(i, ts(1), 2.0, v) for i, v in enumerate(odd)]))
    assert [r[2] for r in content_by_key(store)] == [2.0] * len(odd)


def content_by_key(store):
    return sorted((tuple(r) for r in store.scan("t", 1).collect()), key=lambda r: r[0])


def test_changes_write_only_their_rows_and_are_merged_in_time(spark, scratch):
    spec = TableSpec(name="t", version=1, primary_key=("cc_num",), event_time="datetime", partition_key="part", partition_expr="'a'")
    store = FeatureStore(spark, scratch)
    store.add_changes(spec, rows(spark, [(i, ts(1), 0.0, "a") for i in range(50)]))
    for n in range(1, MAX_CHANGE_FOLDERS + 3):
        store.add_changes(spec, rows(spark, [(n, ts(1), float(n), "a")]))
        if n <= MAX_CHANGE_FOLDERS:
            assert spark.read.parquet(f"{scratch}/t/v1/write={n + 1}").count() == 1
        assert [r[2] for r in content_by_key(store)] == [float(i) if 0 < i <= n else 0.0 for i in range(50)]
    assert sum(p.changes for p in store.parts("t", 1)) == 1
    store.upsert(spec, rows(spark, [(1, ts(1), -1.0, "a")]))
    store.remove_replaced(spec)
    assert content_by_key(store)[1][2] == -1.0 and len(store.parts("t", 1)) == 1
    assert [p.name for p in Path(scratch, "t/v1").glob("write=*")] == [f"write={store.parts('t', 1)[0].write}"]


def test_unreadable_table_is_an_error_not_an_empty_one(spark, scratch):
    store = FeatureStore(spark, scratch)
    store.upsert(SPEC, rows(spark, [(1, ts(1), 1.0, "a")]))
    file = next(p for p in Path(scratch).glob("t/v1/write=1/part=a/*.parquet"))
    file.write_bytes(b"corrupted for the test")
    with pytest.raises(Exception):
        store.upsert(SPEC, rows(spark, [(2, ts(1), 1.0, "a")]))
    assert store.exists("t", 1) and file.exists()


def test_csv_export_reads_back_unchanged(spark, scratch):
    from cardsight.sources.csv_export import read_exact_csv, write_exact_csv
    texts = [None, "", " ", "a,b", 'say "hi"', '"', "line\nbreak", "cr\r\nlf", "100%", "%0A", "%00", "\\", "\\n", "é", "null"]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "i int, t string, split string")
    write_exact_csv(df, f"{scratch}/csv", partition_by="split")
    assert [r.t for r in read_exact_csv(spark, f"{scratch}/csv", df.schema).orderBy("i").collect()] == texts


@pytest.mark.parametrize("spec", [SPEC, TableSpec(name="t", version=1, primary_key=("cc_num",), event_time="datetime"),
                                  TableSpec(name="t", version=1, primary_key=("cc_num",), event_time="datetime", partition_key="part",
                                            partition_expr="if(hour(datetime) < 3, 'a', 'b')")])
def test_delete_without_a_match_writes_nothing(spark, scratch, spec):
    store = FeatureStore(spark, scratch)
    store.upsert(spec, rows(spark, [(1, ts(1), 1.0, "a"), (1, ts(5), 1.0, "b"), (2, ts(1), 2.0, "a")]))
    ids = spark.createDataFrame([(2, ts(1)), (3, ts(5))], "cc_num long, datetime timestamp")
    store.delete(spec, ids)
    once = store.parts("t", 1)
    store.delete(spec, ids)
    assert store.parts("t", 1) == once
    assert content(store) == [(1, ts(1), 1.0, "a"), (1, ts(5), 1.0, "b")]


def test_partitions_of_an_upsert_are_found_in_one_read(spark, scratch, monkeypatch):
    spec = TableSpec(name="t", version=1, primary_key=("cc_num",), event_time="datetime", partition_key="part",
                     partition_expr="date_format(datetime, 'yyyy-M')")
    store, plans, names = FeatureStore(spark, scratch), [], FeatureStore._names

    def recorded(self, partitions):
        plans.append(partitions._jdf.queryExecution().optimizedPlan().toString())
        return names(self, partitions)

    monkeypatch.setattr(FeatureStore, "_names", recorded)
    feb, path = dt.datetime(2024, 2, 1), f"{scratch}/incoming"
    store.upsert(spec, rows(spark, [(1, ts(1), 1.0, "2024-1"), (1, feb, 1.0, "2024-2")]))
    rows(spark, [(1, feb, 2.0, "2024-2"), (None, feb, 3.0, "2024-2"), (2, None, 4.0, None)]).write.parquet(path)
    store.upsert(spec, spark.read.schema(SCHEMA).parquet(path), staged=True)
    assert [(p.count("Relation"), "Aggregate" in p) for p in plans] == [(1, False)]
    assert set(map(tuple, store.scan("t", 1).collect())) == {
        (1, ts(1), 1.0, "2024-1"), (1, feb, 2.0, "2024-2"), (None, feb, 3.0, "2024-2"), (2, None, 4.0, None)}
