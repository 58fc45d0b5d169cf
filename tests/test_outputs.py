"""Tests for versioned outputs, upsert stores, join helpers, folder sources and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.operators import relational
from scopesift.operators.relational import (
    broadcast_if_small,
    collect_bounded,
    join_lookup,
    join_skewed,
    create_local_table,
)
from scopesift.operators.screening import (
    BITMAP_WORDS,
    semi_join,
    attach,
    bloom_semi_join,
    anti_join,
)
from scopesift.plans.texts import upsert_texts
from scopesift.scratch import new_scratch_path, get_shared_folder
from scopesift.sources import folders, storage
from scopesift.sources.folders import read_folder
from scopesift.sources.outputs import VersionedOutput
from scopesift.sources.stores import UpsertStore
from scopesift.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    find_binary_shuffles,
)


def test_uncommitted_version_is_ignored_and_no_files_are_deleted(spark, tmp_path):
    (tmp_path / "notes.md").write_text("not ours")
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(InputError, match="No finished output"):
        output.current()
    output.write_json("doc", {"n": 1})
    with pytest.raises(InterruptedError), output.publish() as folder:
        Path(folder).mkdir()
        raise InterruptedError
    assert output.read_json("doc") == {"n": 1}
    assert output.obsolete() == []

    output.write_json("doc", {"n": 2})
    assert output.read_json("doc") == {"n": 2}
    assert output.obsolete() == [f"{tmp_path}/v000001", f"{tmp_path}/v000002"]
    assert all(
        Path(path).exists() for path in [*output.obsolete(), tmp_path / "notes.md"]
    )


def test_write_with_rejects_splits_accepted_and_rejected_rows(spark, tmp_path):
    df = create_local_table(spark, [(1, None), (2, "broken")], "n int, error string")
    output = VersionedOutput(spark, str(tmp_path))
    accepted_df, rejected_df = output.write_with_rejects(df)
    assert (accepted_df.collect(), rejected_df.collect()) == ([(1,)], [(2, "broken")])
    assert output.read_table().count() == 2
    assert [
        split_df.count() for split_df in output.write_with_rejects(df.limit(0))
    ] == [0, 0]


@pytest.mark.parametrize(("by_age", "winner"), [(False, "late"), (True, "young")])
def test_store_deduplicates_by_key_across_upserts_and_compaction(
    spark, tmp_path, by_age, winner
):
    schema = "name string, age int, note string"
    store = UpsertStore(
        spark, str(tmp_path), schema, ["name"], [F.asc("age")] if by_age else []
    )
    assert store.read().collect() == []
    store.upsert(
        create_local_table(spark, [("a", 1, "young"), ("b", 1, "kept")], schema)
    )
    for _ in range(2):
        store.upsert(
            create_local_table(spark, [("a", 2, "late"), ("c", 2, "new")], schema)
        )
    expected = [("a", winner), ("b", "kept"), ("c", "new")]
    assert_same_rows(store.read().drop("age"), expected)
    assert_same_rows(
        store.read(create_local_table(spark, [("a",)], "name string")).drop("age"),
        expected[:1],
    )

    store.compact()
    assert_same_rows(store.history().drop("age"), expected)
    assert "Exchange" not in get_physical_plan(store.read())


def test_store_read_does_not_shuffle_content_and_empty_upsert_is_noop(spark, tmp_path):
    store = UpsertStore(spark, str(tmp_path), "name bigint, content binary", ["name"])
    store.upsert(
        spark.range(1000).selectExpr(
            "nullif(id, 0) as name", "binary('old') as content"
        )
    )
    store.upsert(store.read().limit(0))
    assert len(store.output.live()) == 1

    store.upsert(
        spark.range(3).selectExpr("nullif(id, 0) as name", "binary('new') as content")
    )
    assert find_binary_shuffles(store.read()) == []
    assert dict(store.read().groupBy("content").count().collect()) == {
        b"old": 997,
        b"new": 3,
    }
    assert {
        path.split("/")[-2]
        for path in store.history(spark.range(7, 9).toDF("name")).inputFiles()
    } == {"v000001"}


def test_upsert_texts_detects_changes_without_shuffling_content(
    spark, tmp_path, monkeypatch
):
    def make_files_df(start, end, content_expr):
        return spark.range(start, end).selectExpr(
            "concat(id, '.txt') as filename", f"binary({content_expr}) as content"
        )

    def upsert_spy(store, df):
        shuffles.extend(find_binary_shuffles(df))
        return original_upsert(store, df)

    shuffles, original_upsert = [], UpsertStore.upsert
    monkeypatch.setattr(UpsertStore, "upsert", upsert_spy)
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 2000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        upsert_texts(make_files_df(0, 1000, "'old'"), str(tmp_path), run=1)
        store = upsert_texts(
            make_files_df(995, 1005, "if(id < 997, 'old', 'new')"), str(tmp_path), run=2
        )
    assert shuffles == []
    assert dict(store.read().groupBy("changed_in").count().collect()) == {1: 997, 2: 8}


@pytest.mark.parametrize("n_words", ["1", "4096"])
@pytest.mark.parametrize("limit", [-1, 10_000])
def test_bloom_filtered_joins_are_exact_regardless_of_saturation(
    spark, monkeypatch, limit, n_words
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(2000).selectExpr("nullif(int(id), 0) as key", "id as _word")
    keys_df = spark.range(0, 2000, 20).selectExpr("nullif(id, 0) as key")
    lookup_df = keys_df.withColumn("extra", F.col("key") + 1)
    with session_settings(spark, {BITMAP_WORDS: n_words}):
        assert_same_rows(semi_join(df, keys_df), df.filter("_word % 20 = 0"))
        assert_same_rows(anti_join(df, keys_df), df.filter("_word % 20 > 0"))
        assert_same_rows(
            attach(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
        )
        assert (bloom_semi_join(df, keys_df, "key").count() < 110) == (n_words != "1")


def test_skewed_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id % 500) as key", "id")
    lookup_df = spark.range(400).selectExpr("id as key", "-id as found")
    key_counts_df = df.groupBy("key").count().toDF("key", "n")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            join_skewed(df, lookup_df, ["key"], ["id"], key_counts_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row[:3] for row in joined_rows) == sorted(
        df.join(lookup_df, "key").collect()
    )
    assert len({row.task for row in joined_rows if row.key == 0}) > 4


def test_read_folder_returns_all_matching_files_with_exact_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_NAMES_PER_PAGE", 1)
    folder = tmp_path / "a folder é%20"
    (folder / "nested.txt").mkdir(parents=True)
    files = {
        "a b%20é:[1].txt": b"\xff\r\n",
        "_under.txt": b"u",
        ".dot.txt": b"d",
        "empty.txt": b"",
    }
    for name, content in (
        files | {"LOUD.TXT": b"", "nested.txt/deep.txt": b""}
    ).items():
        (folder / name).write_bytes(content)
    assert_same_rows(read_folder(spark, str(folder), ".txt"), files.items())
    assert read_folder(spark, str(folder), ".pdf").count() == 0


def test_paginated_listing_includes_hidden_and_empty_files(spark, tmp_path):
    file_sizes = {"_under.txt": 1, ".dot.txt": 2, "empty.txt": 0}
    (tmp_path / "nested.txt").mkdir()
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    assert dict(storage.iterate_files(spark, str(tmp_path))) == file_sizes


def test_error_message_identifies_missing_input(spark, tmp_path):
    with pytest.raises(InputError, match="No folder of '.txt' files at .*absent"):
        read_folder(spark, f"{tmp_path}/absent", ".txt")
    with pytest.raises(InputError, match="No text_files table"):
        read_table(spark, str(tmp_path), "text_files")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(200, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    names_df = broadcast_if_small(
        create_local_table(spark, [("x" * 100,)], "name string")
    )
    left_df = spark.range(10).selectExpr("string(id) as name")
    assert (
        "Broadcast" in get_physical_plan(left_df.join(names_df, "name"))
    ) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 10_000])
def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, monkeypatch, limit, how
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id % 7) as key", "id")
    lookup_df = spark.range(5).selectExpr("id as key", "struct(array(id, id)) as found")
    joined_df = join_lookup(df, lookup_df, ["key"], ["id"], how)
    assert ("_salt" in get_physical_plan(joined_df)) == (limit == 0)
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", how).collect()
    )


def test_collect_bounded_raises_above_max_rows(spark):
    with pytest.raises(InputError, match="more than 5 rows"):
        collect_bounded(spark.range(6), "list", max_rows=5)
