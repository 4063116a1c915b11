from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tallyhouse.functions.expressions import literal
from tallyhouse.model.lake import Lake
from tallyhouse.quality.assertions import DataCheckError, unique_key_check
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed_files import find_files_with_keys, filter_by_key_hashes
from tallyhouse.sources.scratch import get_checkpoint_folder, stage, staged
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import (
    COMPACTION_FAN_IN,
    ROWS_PER_FILE_SETTING,
    CommitLog,
)

from .shop import line, listed, order, tuples


@pytest.fixture
def rows(spark):
    return lambda values, columns="k, v": spark.sql(
        f"SELECT * FROM VALUES {values} AS given({columns})"
    )


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_failed_write_or_check_leaves_rows_and_cursor_unchanged(warehouse, rows):
    table = warehouse.table("t")
    table.replace(rows("(1, 'a')"), cursor=1)
    with pytest.raises(DataCheckError):
        table.replace(rows("(2, 'b'), (2, 'c')"), unique_key_check("k"), cursor=2)
    with pytest.raises(Exception, match="disk on fire"):
        table.append(
            warehouse.spark.range(1).selectExpr(
                "int(id) AS k", "string(raise_error('disk on fire')) AS v"
            )
        )
    assert (tuples(table.read()), table.state) == ([(1, "a")], {"cursor": 1})


def test_append_evolves_schema_without_rewriting_files(warehouse, rows):
    table = warehouse.table("t", partition_by=["k"])
    table.append(rows("(1, 'a')"))
    initial_files = list_parquet_files(warehouse.root)
    table.append(rows("(1, 'b', true)", "k, v, added"))
    assert initial_files < list_parquet_files(warehouse.root)
    assert tuples(table.read()) == [(1, "a", None), (1, "b", True)]


def test_replace_partitions_overwrites_only_partitions_in_batch(warehouse, rows):
    table = warehouse.table("t", partition_by=["k"])
    table.append(rows("(1, 'a'), (2, 'b'), (NULL, 'c')"))
    table.append(rows("(2, 'd'), (3, 'e')"))
    table.replace_partitions(rows("(2, 'x'), (NULL, 'y')"))
    assert tuples(table.replace_partitions(rows("(9, 'z')").limit(0))) == [
        (1, "a"),
        (2, "x"),
        (3, "e"),
        (None, "y"),
    ]


def test_insert_new_skips_existing_keys(warehouse, rows):
    table = warehouse.table("t", keys=["k"])
    table.insert_new(rows("(1, 'a'), (NULL, 'b')"))
    assert tuples(table.insert_new(rows("(1, 'x'), (NULL, 'y'), (2, 'z')"))) == [
        (1, "a"),
        (2, "z"),
        (None, "b"),
    ]


@pytest.mark.parametrize("rows_per_file", ["1", "50"])
def test_upsert_replaces_all_rows_per_key_and_deletes_touched_keys_not_in_batch(
    warehouse, rows, configure, rows_per_file
):
    configure({ROWS_PER_FILE_SETTING: rows_per_file})
    table = warehouse.table("t", keys=["k"], partition_by=["v"])
    table.upsert(rows("('p', 'a'), ('p', 'b'), ('q', 'c'), ('r', 'd'), ('s', 'e')"))
    table.upsert(rows("('p', 'x')"), touched=rows("('p'), ('q'), ('r')", "k"))
    table.upsert(rows("('r', 'y', true)", "k, v, added"), cursor=3)
    assert tuples(warehouse.read("t")) == [
        ("p", "x", None),
        ("r", "y", True),
        ("s", "e", None),
    ]
    assert table.state == {"cursor": 3}


def test_merge_is_idempotent_and_independent_of_batch_order(warehouse, rows):
    table = warehouse.table("t", keys=["k"])
    for batch in (
        "(1, 5), (2, NULL), (NULL, 4)",
        "(1, 3), (2, 1), (2, 0), (3, 1), (NULL, 2)",
        "(1, 5), (2, NULL)",
    ):
        table.merge_first(rows(batch), ["v DESC"])
    assert tuples(table.read()) == [(1, 5), (2, 1), (3, 1), (None, 4)]


def test_time_travel_reads_earlier_version(warehouse, rows):
    table = warehouse.table("t")
    for version in (1, 2):
        table.replace(rows(f"({version}, 'a')"))
    assert (tuples(table.read(version=1)), tuples(table.read())) == (
        [(1, "a")],
        [(2, "a")],
    )


def test_latest_commit_is_found_without_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "matching")
    commit_log = CommitLog(Folder(spark, tmp_path))
    for version in range(20):
        assert commit_log.version == version
        commit_log.add({})


def test_concurrent_appends_succeed_and_other_conflicting_writes_fail(
    warehouse, rows, monkeypatch
):
    table, concurrent_writer = (warehouse.table("t", keys=["k"]) for _ in range(2))
    original_write = table._write

    def write_after_concurrent_append(*args):
        concurrent_writer.append(rows(f"({100 + concurrent_writer.version}, 'rival')"))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_append)
    table.append(rows("(1, 'mine')"))
    for write_fn in (table.upsert, table.insert_new, table.replace):
        with pytest.raises(FileExistsError, match="another run"):
            write_fn(rows("(2, 'lost')"))
    assert tuples(table.read(), "k") == [(1,), (100,), (102,), (103,), (104,)]


def test_staging_uses_checkpoint_folder_and_cleans_up_on_exit(spark, rows):
    checkpoint_folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(checkpoint_folder in uri for uri in stage(rows("(1, 'a')")).inputFiles())
    with staged(rows("(1, 'a')")) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_missing_optional_feed_is_empty_but_missing_data_dir_raises(spark, shop):
    payouts_df = Feeds(spark, shop.data_dir).read("payout_rows")
    assert payouts_df.count() == 0
    assert ("paid_amount", "bigint") in payouts_df.dtypes
    with pytest.raises(FileNotFoundError):
        Feeds(spark, shop.data_dir / "mistyped")


def test_settings_keep_first_duplicate_key_and_enforce_row_limit(spark, shop):
    shop.deliver(
        "config_rows",
        *listed("brand", {"a": "first"}),
        *listed("brand", {"a": "second", "b": "other"}),
    )
    feeds = Feeds(spark, shop.data_dir)
    assert feeds.settings.mapping("brand") == {"a": "first", "b": "other"}
    with pytest.raises(ValueError, match="over 3 rows"):
        Settings(feeds.read("config_rows"), max_rows=3)


def test_only_requested_nested_fields_are_read(spark, shop):
    shop.deliver("order_versions", order(1, line_items=[line("A", price=5), None]))
    lake = Lake(spark, shop.data_dir, line_items=["sku"])
    assert tuples(lake.orders, "line_items") == [([{"sku": "A"}, None],)]


def test_shop_seed_files_override_defaults(spark, tmp_path):
    seed_files = {
        "seeds/branch.csv": "config_no,branch_code,branch_name\n2,B1,Later\n1,B1,Quay",
        "seeds/default/branch.csv": "config_no,branch_code,branch_name\n1,B9,Default",
        "seeds/default/sku_alias.csv": "config_no,sku,base_sku,units\n1,BOX,TEA,6",
    }
    for name, text in seed_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    settings = Feeds(spark, tmp_path).settings
    assert (
        settings.branch_names,
        settings.sku_aliases["BOX"].units,
        settings.campaigns,
    ) == ({"B1": "Quay"}, 6, {})


@pytest.mark.parametrize(
    ("key", "batch"),
    [("md5(string(id))", "id = 7"), ("100 * id", "id BETWEEN 4000 AND 4099")],
)
def test_small_batch_reads_and_rewrites_only_matching_file(
    spark, warehouse, configure, key, batch
):
    configure({ROWS_PER_FILE_SETTING: "200"})
    table = warehouse.table("t", keys=["k"])
    files_before = set(
        table.replace(
            spark.range(5000).selectExpr(f"{key} AS k", "0 AS v")
        ).inputFiles()
    )
    updates_df = spark.range(5000).filter(batch).selectExpr(f"{key} AS k", "1 AS v")
    (matched_file,) = table.read_keys_of(updates_df).inputFiles()
    files_after = set(table.merge_first(updates_df, ["v DESC"]).inputFiles())
    assert (
        len(files_before) > 10
        and files_before - files_after == {matched_file}
        and len(files_after - files_before) == 1
    )
    assert tuples(table.read(), "count(*)", "sum(v)") == [(5000, updates_df.count())]


@pytest.mark.parametrize("n_rows", [300_000, 1_200_000])
def test_rows_rewritten_for_recent_ids_do_not_grow_with_table_size(
    spark, warehouse, configure, n_rows
):
    configure(
        {
            "spark.sql.shuffle.partitions": str(n_rows // 100_000),
            "spark.sql.adaptive.enabled": "false",
        }
    )
    table = warehouse.table("t", keys=["k"])
    table.replace(spark.range(n_rows).selectExpr("id AS k", "0 AS v"))
    recent_df = spark.range(n_rows - 60_000, n_rows, 500).selectExpr(
        "id AS k", "1 AS v"
    )
    rewritten_files = set(table.read().inputFiles()) - set(
        table.merge_first(recent_df, ["v DESC"]).inputFiles()
    )
    assert spark.read.parquet(*rewritten_files).count() < 140_000
    assert tuples(table.read(), "count(*)", "sum(v)") == [(n_rows, 120)]


def test_skewed_key_is_split_across_tasks_and_fully_replaced_by_upsert(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = warehouse.table("t", keys=["k"])
    stored_df = table.replace(
        spark.range(30_000).selectExpr(
            "IF(id % 3 = 0, 0, id) AS k", "id AS v", "map(1, id) AS m"
        )
    )
    assert (
        stored_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 7500
    )
    assert tuples(
        table.upsert(spark.range(1).selectExpr("id AS k")),
        "count(*)",
        "count_if(k = 0)",
    ) == [(20_001, 1)]


def make_hashed_key_df(spark, start: int, end: int, step: int = 1, value: int = 0):
    return spark.range(start, end, step).selectExpr(
        "md5(string(id)) AS k", f"{value} AS v", "int(id % 10) AS month"
    )


def test_hashed_key_batches_rewrite_only_matching_files(spark, warehouse, configure):
    configure({ROWS_PER_FILE_SETTING: "1000"})
    table = warehouse.table("t", keys=["k"], partition_by=["month"])
    files_before = set(table.replace(make_hashed_key_df(spark, 0, 50_000)).inputFiles())
    assert len(files_before) >= 50
    for write_fn in (
        table.insert_new,
        table.upsert,
        lambda df: table.merge_first(df, ["v DESC"]),
    ):
        assert files_before < set(
            write_fn(make_hashed_key_df(spark, 50_000, 50_500, value=1)).inputFiles()
        )
    merged_df = table.merge_first(
        make_hashed_key_df(spark, 0, 50_000, 10_001, value=1), ["v DESC"]
    )
    assert len(files_before - set(merged_df.inputFiles())) == 5
    assert tuples(merged_df, "count(*)", "count(DISTINCT k)", "sum(v)") == [
        (50_500, 50_500, 505)
    ]


@pytest.mark.parametrize(
    "step", [1, 97], ids=["by a scan of the keys", "by Bloom filters"]
)
def test_merging_duplicate_and_stale_rows_rewrites_no_files(
    spark, warehouse, configure, step
):
    configure({ROWS_PER_FILE_SETTING: "1000"})
    table = warehouse.table("t", keys=["k"], partition_by=["month"])
    files_before = set(
        table.replace(make_hashed_key_df(spark, 0, 20_000, value=5)).inputFiles()
    )
    stale_df = make_hashed_key_df(spark, 0, 10_000, step, value=5).union(
        make_hashed_key_df(spark, 10_000, 20_000, step, value=4)
    )
    assert (
        set(table.merge_first(stale_df, ["v DESC"], cursor=1).inputFiles())
        == files_before
    )
    assert table.state == {"cursor": 1}
    merged_df = table.merge_first(
        stale_df.union(make_hashed_key_df(spark, 19_999, 20_001, value=6)), ["v DESC"]
    )
    assert len(files_before - set(merged_df.inputFiles())) == 1
    assert tuples(
        merged_df, "count(*)", "count(DISTINCT k)", "min(v)", "count_if(v = 6)"
    ) == [(20_001, 20_001, 5, 2)]


def test_new_event_for_existing_key_is_appended_without_rewrite(warehouse, rows):
    table = warehouse.table("t", keys=["k"])
    files_before = set(
        table.merge_first(
            rows("(1, 1, 0), (1, NULL, 0)", "k, event, v"), ["v"], per=["event"]
        ).inputFiles()
    )
    merged_df = table.merge_first(
        rows("(1, 2, 9), (1, NULL, 9)", "k, event, v"), ["v"], per=["event"]
    )
    assert files_before < set(merged_df.inputFiles())
    assert tuples(merged_df) == [(1, 1, 0), (1, 2, 9), (1, None, 0)]


def test_random_merges_keep_max_value_per_key(warehouse, rows, configure):
    configure({ROWS_PER_FILE_SETTING: "3"})
    table = warehouse.table("t", keys=["k"], partition_by=["p"])
    expected = {}
    rng = random.Random(2)
    for _ in range(6):
        batch = [(rng.randrange(20), rng.randrange(10)) for _ in range(15)]
        table.merge_first(
            rows(", ".join(str((k, v, v % 2)) for k, v in batch), "k, v, p"), ["v DESC"]
        )
        for key, value in batch:
            expected[key] = max(value, expected.get(key, value))
        assert tuples(table.read(), "k", "v") == sorted(expected.items())


def test_upsert_onto_earlier_version_rolls_back_later_commits(warehouse, rows):
    table = warehouse.table("t", keys=["k"])
    table.upsert(rows("(1, 'a'), (2, 'b')"), cursor=1)
    table.upsert(rows("(1, 'undone'), (3, 'undone')"), cursor=2)
    assert tuples(table.upsert(rows("(2, 'c')"), onto=1)) == [(1, "a"), (2, "c")]
    assert (table.version, table.state) == (3, {"cursor": 1})
    assert tuples(table.upsert(rows("(4, 'd')"), onto=0)) == [(4, "d")]


def test_bloom_filters_prune_files_and_large_batch_fallback_finds_same_files(
    spark, warehouse, configure
):
    configure({ROWS_PER_FILE_SETTING: "1000", "spark.sql.adaptive.enabled": "false"})
    stored_df = spark.read.parquet(
        *warehouse.table("t", keys=["k"])
        .replace(make_hashed_key_df(spark, 0, 20_000))
        .inputFiles()
    )
    lookup_df = make_hashed_key_df(spark, 19_998, 20_100)
    matched_df = filter_by_key_hashes(stored_df, lookup_df, ["k"], most_named=1000)
    assert len(matched_df.collect()) == 2
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000
    assert set(find_files_with_keys(stored_df, lookup_df, ["k"], most_named=10)) == set(
        find_files_with_keys(stored_df, lookup_df, ["k"])
    )


@pytest.mark.parametrize(
    "key",
    ["id", "int(id)", "timestamp_seconds(60 * id)", "date_from_unix_date(int(id))"],
)
def test_recent_key_lookup_skips_bloom_filters_of_older_files(
    spark, warehouse, configure, key
):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def measure_lookup_bytes(*ids: int | None) -> int:
        lookup_df = spark.sql(
            f"SELECT explode(array({', '.join(f'bigint({literal(n)})' for n in ids)})) AS id"
        )
        bytes_before = get_bytes_read()
        assert find_files_with_keys(
            stored_df, lookup_df.selectExpr(f"{key} AS k"), ["k"]
        )
        return get_bytes_read() - bytes_before

    configure({ROWS_PER_FILE_SETTING: "5000"})
    source_df = (
        spark.range(200_000).selectExpr("nullif(id, 5) AS id").selectExpr(f"{key} AS k")
    )
    stored_df = spark.read.parquet(
        *warehouse.table("t", keys=["k"]).replace(source_df).inputFiles()
    )
    assert 2 * measure_lookup_bytes(199_998, 199_999) < min(
        measure_lookup_bytes(-1, 199_999), measure_lookup_bytes(None, 300_000)
    )


def test_key_lookup_handles_narrower_key_type_and_special_partition_values(
    warehouse, rows
):
    table = warehouse.table("t", keys=["k"], partition_by=["p"])
    table.replace(
        rows("(1L, 0, 'a b/c:50%+é*'), (2L, 0, NULL), (3L, 0, 'x')", "k, v, p")
    )
    assert tuples(table.read_keys_of(rows("(1), (2)", "k")), "k") == [(1,), (2,)]
    assert tuples(
        table.upsert(rows("(1L, 1, 'x'), (2L, 1, 'x')", "k, v, p")), "k", "v"
    ) == [(1, 1), (2, 1), (3, 0)]


def test_random_upserts_and_inserts_match_dict_reference_model(
    warehouse, rows, configure
):
    configure({ROWS_PER_FILE_SETTING: "3"})
    table, expected, rng = (
        warehouse.table("t", keys=["k"], partition_by=["a", "b"]),
        {},
        random.Random(1),
    )
    for batch_id in range(12):
        batch = {
            key: (key, batch_id, rng.randrange(2), rng.randrange(2))
            for key in rng.sample(range(60), 8)
        }
        write_fn, expected = (
            (table.upsert, expected | batch)
            if batch_id % 3
            else (table.insert_new, batch | expected)
        )
        write_fn(rows(", ".join(map(str, batch.values())), "k, v, a, b"))
    assert tuples(table.read()) == sorted(expected.values())
    unaffected_rows = [row for row in sorted(expected.values()) if row[2:] != (0, 1)]
    assert tuples(table.replace_partitions(rows("(99, 0, 0, 1)", "k, v, a, b"))) == [
        *unaffected_rows,
        (99, 0, 0, 1),
    ]


def test_commit_size_and_file_count_stay_bounded_over_many_appends(spark, warehouse):
    table = warehouse.table("t")
    file_counts = [
        len(table.append(spark.range(n, n + 1, 1, 1)).inputFiles()) for n in range(60)
    ]
    commit_sizes = [
        path.stat().st_size
        for path in sorted(Path(warehouse.root).glob("t/_commits/*.json"))
    ]
    assert max(file_counts) == COMPACTION_FAN_IN and max(commit_sizes) < 1.05 * max(
        commit_sizes[:10]
    )
    assert tuples(table.read()) == [(n,) for n in range(60)]
    assert table.read(version=20).count() == 20


def test_unused_paths_match_files_unreferenced_by_retained_versions(
    warehouse, rows, configure
):
    def resolve_files(paths) -> set[Path]:
        local_paths = (Path(path.removeprefix("file://")) for path in paths)
        return {
            file
            for path in local_paths
            for file in ([path] if path.is_file() else list_parquet_files(path))
        }

    configure({ROWS_PER_FILE_SETTING: "1"})
    table = warehouse.table("t", keys=["k"])
    snapshot_files = [
        resolve_files(table.upsert(rows(batch)).inputFiles())
        for batch in ("(1, 0), (2, 0)", "(1, 1)", "(1, 2)")
    ]
    assert (
        resolve_files(table.unused_paths())
        == list_parquet_files(warehouse.root) - snapshot_files[2]
    )
    assert (
        resolve_files(table.unused_paths(since_version=2))
        == snapshot_files[0] - snapshot_files[1]
        != set()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
