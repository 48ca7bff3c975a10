"""Round trips through the sinks and the versioned store."""

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from routekit import schemas
from routekit.sources.sinks import read_csv, write_csv, write_timeline
from routekit.sources.store import VersionedTable


def tricky_rows():
    # Made-up values with separators, quotes, a line break, accents, blanks and NULLs.
    return [
        (dt.date(2026, 1, 10), 'CD0,1 ', "R\"1", "usuá\nrio", 1, "M,1", 7, dt.datetime(2026, 1, 10, 8, 0, 1), " u ",
         -23.123456789012, -46.5, "2", "entrega", None, 1),
        (None, None, "R2", None, None, "", None, None, "", 0.1 + 0.2, None, "retorno_cdd", "retorno_cdd", 0, 2),
    ]


def test_csv_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(tricky_rows(), schemas.TIMELINE)
    write_csv(df, f"{scratch}/csv", cluster_by=("route_id", "seq"))
    back = read_csv(spark, f"{scratch}/csv", schemas.TIMELINE)
    assert sorted(back.collect(), key=lambda r: r.seq) == sorted(df.collect(), key=lambda r: r.seq)
    header = spark.read.text(f"{scratch}/csv").first().value
    assert header.startswith("route_date,origin_hub,route_id")


def test_timeline_parquet_is_clustered_and_replaced(spark, scratch):
    df = spark.createDataFrame(tricky_rows(), schemas.TIMELINE)
    write_timeline(df, f"{scratch}/t")
    write_timeline(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_versioned_table_skips_a_repeated_batch(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/v")
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    assert t.commit(a, "b1") == 0
    assert t.commit(a.union(a), "b1") == 0
    assert t.read().count() == 1
    assert t.commit(a.union(a), "b2") == 1 and t.read().count() == 2


def test_stop_before_the_log_changes_nothing(spark, scratch, monkeypatch):
    t = VersionedTable(spark, f"{scratch}/v", keys=("k",))
    t.commit(spark.createDataFrame([(1, 1), (2, 1)], "k int, v int"), "b1")
    new = spark.createDataFrame([(1, 2)], "k int, v int")
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_log", lambda *entry: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            t.replace(new, new, "b2")
    assert sorted(t.read().collect()) == [(1, 1), (2, 1)]
    t.replace(new, new, "b2")
    assert sorted(t.read().collect()) == [(1, 2), (2, 1)]


def test_random_changes_equal_a_dictionary(spark, scratch):
    """Keys hold several rows, leave the table, come back, and one of them is NULL."""
    draw = random.Random(3)
    t = VersionedTable(spark, f"{scratch}/v", keys=("a", "b"))
    held = {}
    for batch in range(7):
        keys = {(draw.choice([None, 1, 2, 3]), draw.choice(["x", "y"])) for _ in range(4)}
        new = {k: [batch * 10 + i for i in range(draw.randint(0, 2))] for k in keys}
        rows = [(*k, v) for k, values in new.items() for v in values]
        keys_table, rows_table = spark.createDataFrame(sorted(keys, key=str), "a int, b string"), spark.createDataFrame(rows, "a int, b string, v int")
        if batch == 3:
            t.append(rows_table, "b3")
            held |= {k: held.get(k, []) + v for k, v in new.items()}
        else:
            for _ in range(2):
                t.replace(keys_table, rows_table, f"b{batch}")
            held |= new
        if batch == 4:
            t.compact()
            t.release()
        assert sorted(map(str, t.read().collect())) == sorted(str(Row(a=k[0], b=k[1], v=v)) for k, values in held.items() for v in values)
    before = t.read(t.latest() - 1).count()
    t.compact()
    assert t.read(t.latest() - 2).count() == before


def test_change_writes_only_its_rows(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/v", keys=("id",))
    t.commit(spark.range(10_000), "all")
    few = spark.range(3)
    t.replace(few, few, "few")
    folder = t.log().where("batch_id = 'few'").first().folder
    assert spark.read.parquet(f"{scratch}/v/{folder}/rows").count() == 3 and t.read().count() == 10_000
