"""Test schema-validated source reads and crash-safe table writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhaul.operators.writing import upsert
from tallyhaul.sources.files import HadoopFileSystem
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.schemas import SCHEMAS, SchemaMismatchError
from tallyhaul.sources.scratch import get_checkpoint_folder, stash, stashed
from tallyhaul.sources.tables import Sources
from tests.support import to_sorted_tuples, store


def make_df(spark, *rows: tuple):
    values_sql = ", ".join(map(str, rows)).replace("None", "NULL")
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(part, key, value)")


def test_schema_mismatch_error_includes_table_and_column_names(spark, tables, tmp_path):
    stores_df = Sources.from_folder(spark, tables(stores_dim=[store()])).stores
    invalid_df = stores_df.drop("city_name").withColumn(
        "provider_id", F.col("provider_id").cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "stores_dim.parquet"))
    with pytest.raises(
        SchemaMismatchError,
        match="stores_dim.*provider_id is string, not bigint.*city_name is missing",
    ):
        Sources.from_folder(spark, str(tmp_path)).table("stores_dim")


def test_catalog_tables_allow_custom_names_and_extra_columns(spark, tables):
    stores_df = Sources.from_folder(spark, tables(stores_dim=[store(7)])).stores
    stores_df.withColumn("extra", F.lit(1)).createOrReplaceGlobalTempView("shops")
    result_df = Sources.from_catalog(
        spark, "global_temp", {"stores_dim": "shops"}
    ).stores
    assert (result_df.columns, to_sorted_tuples(result_df, "provider_id")) == (
        SCHEMAS["stores_dim"].names,
        [(7,)],
    )


def test_stash_writes_to_session_checkpoint_directory(spark):
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        path.startswith(f"file://{checkpoint_dir}/")
        for path in stash(spark.range(3)).inputFiles()
    )
    with stashed(spark.range(3)) as df:
        files = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        assert df.count() == 3
    assert not any(path.exists() for path in files)


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_remove_rejects_directories_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        HadoopFileSystem(spark, str(tmp_path)).remove(str(tmp_path))
    assert tmp_path.exists()


def test_file_and_table_writes_work_without_native_concat(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.mounted.link./output", tmp_path.as_uri())
    output_dir = "viewfs://mounted/output"
    fs = HadoopFileSystem(session, output_dir)
    with fs.staging(output_dir) as staging_dir:
        part_files = [f"{staging_dir}/{name}" for name in "ab"]
        for part_file, text in zip(part_files, ("Звіт, ", "part two")):
            fs.publish(part_file, [text])
        fs.join(part_files, f"{output_dir}/joined.txt")
    assert (fs.names(output_dir), fs.read_text(f"{output_dir}/joined.txt")) == (
        ["joined.txt"],
        "Звіт, part two",
    )

    table = OutputTable(session, f"{output_dir}/table", split_by=["part"])
    table.replace(make_df(session, ("a", 1, 1)))
    assert to_sorted_tuples(table.read()) == [("a", 1, 1)]


def test_concurrent_write_is_detected(spark, tmp_path):
    table, concurrent_writer = (
        OutputTable(spark, str(tmp_path), split_by=["part"]) for _ in range(2)
    )

    def yield_partitions_after_concurrent_commit():
        concurrent_writer.replace(make_df(spark, ("a", 1, 2)))
        yield "a"

    with pytest.raises(FileExistsError):
        table.replace(
            make_df(spark, ("a", 1, 1)), yield_partitions_after_concurrent_commit()
        )
    assert to_sorted_tuples(table.read()) == [("a", 1, 2)]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), split_by=["part"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, ("a", 1, 1), ("b", 2, 1), ("c", 3, 1)))
    original_files = table.read(["a"]).inputFiles()

    table.replace(make_df(spark, ("b", 2, 2)), parts=["b", "c"])
    assert to_sorted_tuples(table.read()) == [("a", 1, 1), ("b", 2, 2)]
    assert to_sorted_tuples(table.read(["c", "z"])) == []
    assert table.read(["a"]).inputFiles() == original_files
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "part", "value") == [
        ("a", 1),
        ("b", 2),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), split_by=["part"])
    table.replace(make_df(spark, ("a", 1, 1)))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            table.read().withColumn("value", F.raise_error("stopped").cast("int"))
        )
    with pytest.raises(ValueError, match="outside"):
        table.replace(make_df(spark, ("b", 2, 2)), parts=["a"])
    assert to_sorted_tuples(table.read()) == [("a", 1, 1)]
    assert spark.read.parquet(str(tmp_path)).count() == 1


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 2, 3])
def test_interrupted_commit_is_completed_on_next_access(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    table = OutputTable(spark, str(tmp_path), split_by=["part"])
    table.replace(make_df(spark, ("a", 1, 1), ("b", 2, 1)))
    allowed_moves = iter(range(moves_before_the_stop))
    original_move = HadoopFileSystem.move

    def move_until_interrupted(fs, names, source, target):
        for name in names:
            if next(allowed_moves, None) is None:
                raise KeyboardInterrupt
            original_move(fs, [name], source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "move", move_until_interrupted)
        table.replace(make_df(spark, ("b", 2, 2), ("c", 3, 2)), mark=7)
    assert OutputTable(spark, str(tmp_path)).mark() == 7
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "part", "value") == [
        ("b", 2),
        ("c", 2),
    ]


def test_run_cleans_up_only_its_own_superseded_writes(spark, tmp_path):
    OutputTable(spark, str(tmp_path)).replace(spark.range(1))
    table = OutputTable(spark, str(tmp_path))
    for row_count in range(2, 7):
        table.replace(spark.range(row_count))
    assert spark.read.parquet(str(tmp_path)).count() == 6
    (previous_run_dir,) = (tmp_path / "_superseded").iterdir()
    assert to_sorted_tuples(spark.read.parquet(str(previous_run_dir))) == [(0,)]


def test_superseded_partitions_are_retained_when_runs_interleave(spark, tmp_path):
    table, other_writer = (
        OutputTable(spark, str(tmp_path), split_by=["part"]) for _ in range(2)
    )
    for value, writer in enumerate([table, other_writer, table]):
        writer.replace(make_df(spark, ("a", 1, value)))
    retained_files = [
        str(file) for file in tmp_path.glob("_superseded/*/part=a/part-*")
    ]
    assert to_sorted_tuples(spark.read.parquet(*retained_files), "value") == [
        (0,),
        (1,),
    ]


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        OutputTable(spark, str(tmp_path)).replace(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_upsert_handles_partition_changes_deletes_and_null_keys(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), split_by=["part"])
    upsert(
        table,
        make_df(spark, ("a", 1, 1), ("b", 2, 1), ("b", None, 1), ("c", 3, 1)),
        ["key"],
    )
    original_files = table.read(["c"]).inputFiles()
    upsert(
        table,
        make_df(spark, ("d", 1, 2), ("b", 2, 0), ("b", None, 2)),
        ["key"],
        keep=F.col("value") > 0,
        mark=4,
    )
    assert to_sorted_tuples(table.read()) == [("b", None, 2), ("c", 3, 1), ("d", 1, 2)]
    assert (table.read(["c"]).inputFiles(), table.mark()) == (original_files, 4)
