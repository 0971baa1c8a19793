"""Verify that file-per-row writes match DataFrameWriter's partition layout without its overhead."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from storepulse.storage.paths import Folder
from storepulse.storage.row_files import write_row_files
from storepulse.storage.table_set import TableWrite
from tests.support.compare import assert_same_rows

ZONES = ["Costa", "../a/b", "50% = [x]: {y}?", "a\\b\n'#*^\"", "Ñandú", "", "_sur"]


@pytest.fixture
def documents(spark):
    rows = [
        (date(2026, 11, 2 + 7 * (n % 2)), zone, f'{{"ñ":{n}}}')
        for n, zone in enumerate(ZONES)
    ]
    rows = spark.createDataFrame(rows, "semana date, zona string, document string")
    return TableWrite(
        rows, "text", ("semana", "zona"), fixed_path=True, file_per_row=True
    )


def files(folder):
    parts = Path(folder).glob("*/*/part*")
    return sorted(
        (part.parent.relative_to(folder), part.read_bytes()) for part in parts
    )


def test_tasks_write_files_directly_without_driver_listing(
    tables, documents, monkeypatch
):
    tables.commit({"plain": replace(documents, file_per_row=False)})
    monkeypatch.delattr(DataFrameWriter, "save")
    monkeypatch.delattr(Folder, "size")
    tables.commit({"direct": documents})
    assert len(files(f"{tables.root}/direct")) == len(ZONES)
    assert files(f"{tables.root}/direct") == files(f"{tables.root}/plain")
    assert tables.partition_sizes("direct") == tables.partition_sizes("plain")
    assert_same_rows(tables.read("direct"), tables.read("plain"))

    for num_rows in (1, 0):
        tables.commit(
            {"direct": replace(documents, rows=documents.rows.limit(num_rows))}
        )
        assert (
            len(files(f"{tables.root}/direct"))
            == tables.read("direct").count()
            == num_rows
        )


def test_rerun_does_not_duplicate_files(documents, tmp_path):
    for _ in range(2):
        write_row_files(documents.rows, str(tmp_path), documents.partition_by)
    assert len(list(tmp_path.glob("*/*/*"))) == len(ZONES)


def test_remote_and_mounted_file_systems_produce_same_files(
    tables, documents, monkeypatch
):
    tables.commit({"mounted": documents})
    monkeypatch.setattr(Folder, "mounted_at", None)
    tables.commit({"remote": documents})
    assert files(f"{tables.root}/remote") == files(f"{tables.root}/mounted")
