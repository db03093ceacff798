"""Tests for the corpus jobs CLI."""

import pytest

from tests.llm.corpus import create_documents_df, collect_sorted
from tickerlake.llm.__main__ import main


def test_job_writes_output(spark, tmp_path):
    create_documents_df(spark, ["a b", "c", "A  B"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["near_duplicate_groups", str(tmp_path), f"{tmp_path}/groups"])
    groups = spark.read.parquet(f"{tmp_path}/groups")
    assert collect_sorted(groups, "doc_id", "component_id") == [(0, 0), (1, 1), (2, 0)]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "embedding_neighbors" in capsys.readouterr().out
