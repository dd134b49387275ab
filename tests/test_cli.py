"""Test the command-line interface against a temporary data lake."""

import shutil

import pytest

from gradehouse.cli import main
from gradehouse.sources.registrar import RegistrarDatabase
from tests.roughen import write_empty_copy
from tests.support import sample_folder


@pytest.fixture
def tables():
    return sample_folder("sf0.001")


def test_exit_code_distinguishes_validation_failure_from_usage_error(
    spark, tables, tmp_path
):
    lake_args = ["--lake", str(tmp_path / "lake")]
    assert main(["load", *lake_args]) == 2
    assert main(["load", *lake_args, "--tables", tables, "--mode", "incremental"]) == 2
    assert main(["restart", *lake_args]) == 2
    assert (
        main(["nightly", *lake_args, "--tables", write_empty_copy(tables, tmp_path)])
        == 1
    )
    assert main(["validate", *lake_args]) == 1


def test_jdbc_connection_count_is_configurable(spark, tmp_path, monkeypatch, caplog):
    def fail_read(registrar, table, term):
        raise ValueError(f"asked for {registrar.connections} connections")

    monkeypatch.setattr(RegistrarDatabase, "read", fail_read)
    source_args = [
        "--jdbc-url",
        "jdbc:none",
        "--conduct-folder",
        ".",
        "--finance-folder",
        ".",
    ]
    assert (
        main(
            ["weekly", "--lake", str(tmp_path), *source_args, "--jdbc-connections", "3"]
        )
        == 2
    )
    assert "asked for 3 connections" in caplog.text
