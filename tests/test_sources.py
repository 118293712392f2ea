"""Tests for tables, journals and the shared scratch folder."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from farelane.ingest.deliveries import SPARK_ERRORS
from farelane.operators.frames import create_small_df
from farelane.sources.files import FileSystemClient
from farelane.sources.scratch import (
    materialize,
    materialize_and_measure,
    scratch_scope,
    get_shared_folder,
)
from farelane.sources.tables import MissingTableError, Table
from tests.compare import assert_same_frame, assert_same_rows
from tests.writes import MAX_FILE_WRITERS_KEY, watched_writes


def parts(spark, *rows):
    return create_small_df(spark, rows, "part string, value int")


def inject_task_failure(df):
    return df.repartition(2).withColumn(
        "value", raise_error("a task fails").cast("int")
    )


def test_table_preserves_partition_column_order_and_types(spark, warehouse):
    df = parts(spark, ("01", 1), ("2023-01", 2), (None, 3))
    assert_same_rows(warehouse.table("t", "part").replace(df).read(), df.collect())


def test_replace_with_empty_df_drops_all_partitions(spark, warehouse):
    table = warehouse.table("t", "part").replace(parts(spark, ("a", 1)))
    assert_same_frame(table.replace(parts(spark)).read(), parts(spark))


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("t", "part").replace(
        parts(spark, ("a", 1), ("b", 2), ("c", 3))
    )
    table.replace_partitions(
        table.read().filter("part = 'a'").withColumn("value", lit(9))
    )
    table.replace_partition("c", parts(spark))
    assert_same_rows(table.read(), [("a", 9), ("b", 2)])


def test_failed_update_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t", "part").replace(parts(spark, ("a", 1)))
    for write_method in (table.append, table.replace_partitions, table.rewrite):
        with pytest.raises(SPARK_ERRORS):
            write_method(inject_task_failure(parts(spark, ("a", 2))))
        assert_same_rows(table.read(), [("a", 1)])


def test_table_is_unreadable_after_failed_full_overwrite(spark, warehouse):
    table = warehouse.table("t").replace(parts(spark, ("a", 1)))
    with pytest.raises(SPARK_ERRORS):
        table.replace(inject_task_failure(parts(spark, ("a", 2))))
    with pytest.raises(MissingTableError):
        table.read()


def test_journal_preserves_entry_order(warehouse):
    assert warehouse.journal("log").entries() == []
    for number in range(11):
        warehouse.journal("log").record(number=number, note="Étang")
    assert [entry["number"] for entry in warehouse.journal("log").entries()] == list(
        range(11)
    )


def test_create_text_does_not_overwrite_existing_file(spark, warehouse):
    fs = FileSystemClient(spark)
    path = warehouse.path("note.txt")
    fs.create_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert (fs.read_text(path), fs.names(warehouse.root)) == ("first", ["note.txt"])


def test_materialize_writes_to_shared_folder(spark):
    df, metrics = materialize_and_measure(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert all(Path(get_shared_folder(spark)).name in file for file in df.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    def create_scratch_file():
        return materialize(spark.range(1)).inputFiles()[0]

    exists = FileSystemClient(spark).exists
    preexisting_file = create_scratch_file()
    with scratch_scope(spark), ThreadPoolExecutor() as pool:
        outer_file = create_scratch_file()
        other_thread_file = pool.submit(create_scratch_file).result()
        with pytest.raises(RuntimeError, match="a job fails"), scratch_scope(spark):
            inner_file = create_scratch_file()
            raise RuntimeError("a job fails")
        assert exists(outer_file) and not exists(inner_file)
    assert (
        exists(preexisting_file)
        and exists(other_thread_file)
        and not exists(outer_file)
    )


def make_mock_session(master, conf):
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return Mock(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, {}))


def test_local_session_uses_temporary_folder():
    session = make_mock_session("local[2]", {})
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_untuned_session_writes_few_partitions_without_sorting(spark, tmp_path):
    untuned_session = spark.newSession()
    untuned_session.conf.set(MAX_FILE_WRITERS_KEY, 0)
    df = parts(untuned_session, ("b", 1), ("a", 2), ("c", 3), ("b", 4))
    original_conf = untuned_session.conf.getAll
    with watched_writes() as writes:
        table = Table(untuned_session, str(tmp_path / "t"), ("part",)).replace(df)
    assert [write.open_files > 3 for write in writes] == [True]
    assert untuned_session.conf.getAll == original_conf
    assert_same_frame(table.read(), df)
