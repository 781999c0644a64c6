"""Tests for the CLI and executor-side dependencies."""

import subprocess
import sys

from pyspark import cloudpickle

from martmill.llm.__main__ import main
from martmill.llm.words import split_words
from tests.llm.helpers import make_edge_case_rows


def test_cli_runs_job_by_name(spark, odd_corpus, tmp_path):
    main(["quality_verdicts", odd_corpus, f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(
        make_edge_case_rows()
    )


def test_pickled_task_code_runs_without_martmill_installed():
    script = (
        "import pickle, sys, pyarrow; sys.modules['martmill'] = None; "
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b a'])).ids)"
    )
    pickled_func = cloudpickle.dumps(split_words)
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=pickled_func)
        == b"[0 1 0]\n"
    )
