"""Stored forms: exact round trips on small made-up rows with awkward values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from tributary.operators import log_questions as q
from tributary.schemas import LOG_COLUMNS, LOG_SCHEMA
from tributary.session import Scratch
from tributary.sources import documents as docs

# Made-up log rows: commas, quotes, spaces, non-ASCII text, NULLs, a leading-zero client.
ODD_LOGS = [
    ("INFO", "2026-02-09T10:00:00+00:00", "022", "api_client", "Failed", "https://h/repos/a/b", "k,1"),
    ("WARN", "t", "22", "retriever", None, 'say "hi"', None),
    ("DEBUG", " padded ", "7", "geolocator", None, None, None),
    ("INFO", "t", "7", "geolocator", None, "Zürich – 東京", None),
    ("INFO", "t", "7", "geolocator", None, "Zürich – 東京", None),
]


def _logs(spark):
    return spark.createDataFrame(ODD_LOGS, LOG_SCHEMA)


def _sorted(df):
    return sorted((tuple(r) for r in df.select(*LOG_COLUMNS).collect()), key=repr)


def test_document_payloads(spark):
    rows = docs.as_documents(_logs(spark))
    assert rows.columns == list(LOG_COLUMNS)
    back = docs.from_documents(rows.withColumn("_id", rows.downloader_id), LOG_SCHEMA)
    assert _sorted(back) == sorted(ODD_LOGS, key=repr)
    partial = docs.from_documents(spark.createDataFrame([Row(_id="x", url="u")]), LOG_SCHEMA)
    assert partial.first().url == "u" and partial.first().access_key is None


def test_scratch_tables_are_deleted_by_name(spark):
    scratch = Scratch(spark)
    first, second = (scratch.store(spark.range(n), f"numbers-{n}") for n in (3, 4))
    folder = first.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file://")
    scratch.delete("numbers-3")
    assert not os.path.exists(folder) and second.count() == 4
    with pytest.raises(KeyError):
        scratch.delete("numbers-3")
