import runpy
import sys

import pytest

from overbank.llm.tables import SCHEMAS, load
from tests.support import create_df, collect_sorted_tuples


def run(monkeypatch, module, *args):
    monkeypatch.setattr(sys, "argv", [module, *map(str, args)])
    runpy.run_module(module, run_name="__main__")


def test_cli_lists_corpus_jobs_and_pipeline(monkeypatch, capsys):
    run(monkeypatch, "overbank.llm")
    run(monkeypatch, "corpus_pipeline")
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert len(job_names) == 11 and {
        "near_duplicates",
        "formatted_conversations",
        "run",
    } <= set(job_names)


def test_job_reads_from_first_directory_containing_table(spark, monkeypatch, tmp_path):
    # The turns are synthetic test data.
    turns_df = create_df(
        spark,
        SCHEMAS["conversations"],
        [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")],
    )
    turns_df.write.parquet(f"{tmp_path}/chats/conversations.parquet")
    input_dirs = [tmp_path / "other", tmp_path / "chats"]
    output_path = f"{tmp_path}/result"
    run(
        monkeypatch,
        "overbank.llm",
        "formatted_conversations",
        "--data",
        *input_dirs,
        "--result",
        output_path,
    )
    expected_text = "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>Hello<|im_end|>"
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        (1, expected_text, [(69, 74)])
    ]
    with pytest.raises(FileNotFoundError, match="no table documents"):
        load(spark, f"{tmp_path}/chats", "documents")
