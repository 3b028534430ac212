import pytest
from pyspark.sql import functions as F

from carespark.sources import folders, tables
from carespark.sources.merge import KeyedTable
from tests.support import assert_rows


def test_append_matches_columns_by_name_and_evolves_schema(spark, namespace):
    table = f"{namespace}.t"
    tables.save_table(spark.sql("SELECT 1 AS a, 'x' AS b"), table)
    tables.save_table(spark.sql("SELECT array(1) AS c, 2 AS A"), table)
    assert_rows(
        tables.load_table(spark, table),
        [{"a": 1, "b": "x", "c": None}, {"a": 2, "b": None, "c": [1]}],
    )
    with pytest.raises(ValueError, match="no columns"):
        tables.save_table(spark.sql("SELECT 1 AS d"), table, widen=False)


def test_save_table_applies_location_and_write_options(spark, namespace, tmp_path):
    table = f"{namespace}.t"
    tables.save_table(spark.range(3), table, location=str(tmp_path / "it's here"))
    tables.save_table(
        spark.table(table).filter("id > 0"),
        table,
        "overwrite",
        options={"Compression": "gzip"},
    )
    assert_rows(tables.load_table(spark, table), [(1,), (2,)])
    assert {
        path.suffixes[-2] for path in (tmp_path / "it's here").glob("*.parquet")
    } == {".gz"}


@pytest.mark.parametrize("mode", tables.WRITE_MODES)
def test_failed_validation_leaves_table_unchanged(spark, namespace, mode):
    table = f"{namespace}.t"
    tables.save_table(spark.range(2), table)
    with pytest.raises(ValueError, match="id must not be null"):
        tables.save_table(
            spark.range(9).selectExpr("nullif(id, 5) AS id"),
            table,
            mode,
            required=["id"],
        )
    with pytest.raises(ValueError, match="missing"):
        tables.save_table(spark.range(9), table, mode, required=["path"])
    assert_rows(tables.load_table(spark, table), [(0,), (1,)])


def test_rejects_invalid_table_name_and_write_mode(spark, namespace):
    with pytest.raises(ValueError):
        tables.publish_table(spark.range(1), "a; DROP TABLE b")
    with pytest.raises(ValueError):
        tables.save_table(spark.range(1), f"{namespace}.t", "ignore")


def test_rejects_location_containing_unrelated_files(spark, namespace, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="belong"):
        tables.save_table(spark.range(1), f"{namespace}.t", "overwrite", str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_append_load_is_idempotent_and_survives_table_recreation(spark, namespace):
    table = f"{namespace}.t"
    tables.create_load_table(spark, table, "id bigint")
    for load_id, df in (
        ("a-0", spark.range(2)),
        ("b-0", spark.range(5, 6)),
        ("a-0", spark.range(2)),
    ):
        tables.append_load(df, table, load_id)
    spark.sql(f"DROP TABLE {table}")
    tables.create_load_table(spark, table, "id bigint")
    assert_rows(tables.load_table(spark, table), [(0, "a-0"), (1, "a-0"), (5, "b-0")])


def test_table_dropped_from_metastore_loads_with_evolved_schema(spark, namespace):
    table = f"{namespace}.t"
    tables.create_load_table(spark, table, "id bigint")
    tables.append_load(spark.range(1), table, "a-0")
    tables.append_load(spark.sql("SELECT 'x' AS note"), table, "a-1")
    spark.sql(f"DROP TABLE {table}")
    assert_rows(tables.load_table(spark, table), [(0, None, "a-0"), (None, "x", "a-1")])


def test_retry_completes_partially_moved_load(spark, namespace, monkeypatch):
    table = f"{namespace}.t"
    tables.create_load_table(spark, table, "id bigint")
    original_rename = folders.rename

    def move_one_file_and_fail(session, source, target):
        file_name = folders.names(session, source)[-1]
        folders.create(session, target)
        original_rename(session, f"{source}/{file_name}", f"{target}/{file_name}")
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "rename", move_one_file_and_fail)
        tables.append_load(spark.range(4, numPartitions=4), table, "a-0")
    tables.append_load(spark.range(4, numPartitions=4), table, "a-0")
    assert_rows(tables.load_table(spark, table).select("id"), [(0,), (1,), (2,), (3,)])


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_unit_counts_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "1L AS n")


def create_counter_table(spark, namespace, combine=add_up):
    return KeyedTable(spark, f"{namespace}.t", combine).create("id bigint, n bigint")


def test_merge_is_idempotent_across_restarts(spark, namespace):
    create_counter_table(spark, namespace).merge(make_unit_counts_df(spark, 40), "a-0")
    spark.sql(f"DROP TABLE {namespace}.t")
    table = create_counter_table(spark, namespace)
    for load_id, num_rows in (("a-0", 40), ("a-1", 1), ("a-1", 1), ("a-2", 0)):
        table.merge(make_unit_counts_df(spark, num_rows), load_id)
    assert_rows(table.load(), [(i, 2 if i == 0 else 1) for i in range(40)])


def test_merge_is_immediately_visible_and_writes_only_new_data(spark, namespace):
    table = create_counter_table(spark, namespace)
    location = tables.table_location(spark, table.name)
    bytes_written = []
    for merge_count, num_rows in enumerate((3, 500_000, 3), 1):
        size_before = folders.size_in_bytes(spark, location)
        table.merge(make_unit_counts_df(spark, num_rows))
        bytes_written.append(folders.size_in_bytes(spark, location) - size_before)
        assert_rows(table.load().filter("id = 0"), [(0, merge_count)])
    assert bytes_written[0] == bytes_written[2] < bytes_written[1] / 100


def test_compaction_preserves_rows_and_replay_detection(spark, namespace):
    table = create_counter_table(spark, namespace)
    for load_id in ("a-0", "a-1"):
        table.merge(make_unit_counts_df(spark, 3), load_id)
    table.compact()
    for load_id in ("a-1", "a-2"):
        table.merge(make_unit_counts_df(spark, 1), load_id)
    assert_rows(table.load(), [(0, 3), (1, 2), (2, 2)])
    assert create_counter_table(spark, namespace, lambda df: df).load().count() == 4


@pytest.mark.parametrize("step", ["merge", "compact"])
def test_interrupted_step_causes_no_data_loss_or_duplicates(
    spark, namespace, monkeypatch, step
):
    table = create_counter_table(spark, namespace)
    table.merge(make_unit_counts_df(spark, 5), "a-0")

    def create_target_and_fail(session, source, target):
        folders.create(session, target)
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "rename", create_target_and_fail)
        (
            table.compact()
            if step == "compact"
            else table.merge(make_unit_counts_df(spark, 2), "a-1")
        )
    spark.sql(f"DROP TABLE {table.name}")
    table = create_counter_table(spark, namespace)
    table.merge(make_unit_counts_df(spark, 2), "a-1")
    table.merge(make_unit_counts_df(spark, 1), "a-2")
    assert_rows(table.load(), [(0, 3), (1, 2), (2, 1), (3, 1), (4, 1)])


def test_keyed_table_supports_schema_evolution(spark, namespace):
    table = create_counter_table(spark, namespace, lambda df: df.drop(tables.LOAD_ID))
    table.merge(make_unit_counts_df(spark, 1))
    table.merge(spark.sql("SELECT 1L AS id, 'x' AS note"))
    assert_rows(table.load(), [(0, 1, None), (1, None, "x")])
