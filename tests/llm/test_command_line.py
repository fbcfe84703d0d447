"""Tests for running corpus jobs from the command line."""

import pytest

from feedloom.llm.__main__ import main
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import values, write_parquet_file


def test_job_writes_output(spark, tmp_path):
    write_parquet_file(
        tmp_path / "documents.parquet",
        [{"doc_id": 1, "text": "cc by"}],
        DOCUMENT_SCHEMA,
    )
    main(["document_licenses", str(tmp_path), str(tmp_path / "out")])
    assert values(spark.read.parquet(str(tmp_path / "out")), "doc_id", "labels") == [
        (1, "cc-by")
    ]


def test_rejects_unknown_job_name(tmp_path):
    with pytest.raises(SystemExit):
        main(["scan_licenses", str(tmp_path), str(tmp_path / "out")])
