"""Tests that a pipeline resumes after its last completed stage, but only if its input is unchanged."""

import pytest

import corpus_pipeline
from farelane.llm.stages import PipelineRun
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, sha256, write_tables


def keep_even(spark, docs, folder):
    return docs.filter("doc_id % 2 = 0")


def keep_small(spark, docs, folder):
    return docs.filter("doc_id < 3")


def fail_while_writing(spark, docs, folder):
    return docs.selectExpr("string(raise_error('stopped for the test')) AS text")


def report(spark, folder, second_stage):
    stages = [("even", keep_even), ("small", second_stage)]
    run = PipelineRun(
        spark, stages, str(folder), ["documents"], str(folder / "work folder")
    )
    return run.complete().collect()


def test_run_resumes_after_last_completed_stage(spark, tmp_path):
    write_tables(tmp_path, [(n, "text") for n in range(6)], [])
    with pytest.raises(Exception, match="stopped for the test"):
        report(spark, tmp_path, fail_while_writing)
    resumed_report = report(spark, tmp_path, keep_small)
    assert [row[:4] for row in resumed_report] == [
        ("even", 6, 3, True),
        ("small", 3, 2, False),
    ]
    assert_same_rows(
        spark.read.parquet(resumed_report[-1].folder).select("doc_id"), [(0,), (2,)]
    )

    rerun_report = report(spark, tmp_path, fail_while_writing)
    assert [(row.reused, row.folder) for row in rerun_report] == [
        (True, row.folder) for row in resumed_report
    ]


def test_changed_input_reruns_all_stages_and_preserves_old_outputs(spark, tmp_path):
    write_tables(tmp_path, [(2, "text")], [])
    old_report = report(spark, tmp_path, keep_small)
    write_tables(tmp_path, [], [])
    new_report = report(spark, tmp_path, keep_small)
    assert [row[:4] for row in new_report] == [
        ("even", 0, 0, False),
        ("small", 0, 0, False),
    ]
    assert spark.read.parquet(old_report[-1].folder).count() == 1


def test_cli_runs_all_stages_and_prints_output_path(spark, tmp_path, capsys):
    text = generate_text(47, 80)
    data_dir = write_tables(tmp_path, [(1, text), (2, text), (3, None)], [])
    corpus_pipeline.main(["--data", data_dir, "--work", str(tmp_path / "work")], spark)
    (tokens_dir,) = tmp_path.glob("work/bpe_encoding-*")
    assert str(tokens_dir) in capsys.readouterr().out
    encoded_df = spark.read.parquet(str(tokens_dir)).select("doc_id", "decoded_sha256")
    assert_same_rows(encoded_df, [(1, sha256(text))])
