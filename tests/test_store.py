from pathlib import Path
from types import SimpleNamespace

import pytest
from shelfcast.sources.scratch import ScratchFolder, ensure_shared_root
from shelfcast.sources.store import KeyedTable, Table, build_date_predicate
from shelfcast.sources.tables import create_small_dataframe
from tests.tables import override_conf, collect_sorted


def make_price_df(spark, *rows):
    return create_small_dataframe(spark, rows, "sku string, time_key int, price double")


def test_upserts_replace_rows_by_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["sku", "time_key"], max_upserts=2)
    table.replace(
        make_price_df(spark, ("a", 20240101, 1.0), ("b", 20240101, 1.0), ("b", -5, 1.0))
    )
    table.add(
        make_price_df(spark, ("a", 20240101, 2.0), ("b", -5, 1.0), ("c", 20240301, 2.0))
    )
    table.add(make_price_df(spark, ("a", 20240101, None)))
    table.add(make_price_df(spark, ("c", 20240301, 4.0)))
    assert len(table.commits.current()) == 2

    reopened = KeyedTable(spark, tmp_path, ["sku", "time_key"])
    expected = [
        ("a", 20240101, None),
        ("b", -5, 1.0),
        ("b", 20240101, 1.0),
        ("c", 20240301, 4.0),
    ]
    assert collect_sorted(reopened.read()) == expected
    lookup_keys_df = make_price_df(
        spark, ("c", 20240301, 0.0), ("b", -5, 0.0), ("b", None, 0.0)
    )
    assert collect_sorted(reopened.read(among=lookup_keys_df)) == expected[1::2]


def test_small_upserts_are_compacted_without_rewriting_base_or_relisting_commits(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, tmp_path, ["sku", "time_key"], max_upserts=2)
    table.replace(make_price_df(spark, *((str(i), 1, 0.0) for i in range(9000))))
    (base_commit,) = table.commits.current()
    monkeypatch.setattr(table.commits, "names", None)
    for i in range(1, 5):
        table.add(make_price_df(spark, (str(i % 3), 1, float(i))))
    reopened = KeyedTable(spark, tmp_path, ["sku", "time_key"])
    assert reopened.commits.current() == table.commits.current()
    assert reopened.commits.current()[::3] == [base_commit]
    assert collect_sorted(reopened.read().filter("price > 0")) == [
        ("0", 1, 3),
        ("1", 1, 4),
        ("2", 1, 2),
    ]


def test_date_predicate_stays_selective_across_many_months(spark):
    keys = [
        year * 10000 + month * 100 + 5
        for year in range(2010, 2025)
        for month in range(2, 12)
    ]
    excluded_keys = [20091231, 20150101, 20151231]
    predicate = build_date_predicate(
        make_price_df(spark, *(("a", key, 0.0) for key in keys))
    )
    filtered_df = make_price_df(
        spark, *(("a", key, 0.0) for key in keys + excluded_keys)
    ).filter(predicate)
    assert collect_sorted(filtered_df, "time_key") == [(key,) for key in keys]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(make_price_df(spark, ("a", 1, 1.0)))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(table.read().filter("raise_error('disk on fire') is null"))
    assert collect_sorted(table.read()) == [("a", 1, 1.0)]
    table.add(make_price_df(spark, ("b", 2, 2.0)))
    assert collect_sorted(table.read()) == [("a", 1, 1.0), ("b", 2, 2.0)]


def test_commits_are_idempotent_per_label(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.add(make_price_df(spark, ("a", 1, 1.0)), "batch_1")
    replayed_df = table.add(make_price_df(spark, ("b", 2, 2.0)), "batch_1")
    assert (
        collect_sorted(replayed_df) == collect_sorted(table.read()) == [("a", 1, 1.0)]
    )


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nothing").read()


def test_scratch_folder_is_created_under_shared_root_and_deleted_on_exit(spark):
    with ScratchFolder(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == Path(ensure_shared_root(spark))
    assert not scratch.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_full_key_lookup_shuffles_each_side_once(spark, tmp_path, capsys):
    table = KeyedTable(spark, tmp_path, ["sku", "time_key"])
    table.add(make_price_df(spark, ("a", 1, 1.0), ("b", 1, 2.0)))
    table.add(make_price_df(spark, ("a", 1, 3.0)))
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read(
            among=make_price_df(spark, ("a", 1, 0.0), ("a", 1, 9.0), (None, 1, 0.0))
        )
        matched_df.explain()
        assert collect_sorted(matched_df) == [("a", 1, 3.0)]
    assert capsys.readouterr().out.count("Exchange") == 2
