"""Shared pytest fixtures: the Spark session and the input data directories for queries."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from reviewlake.session import build_session
from reviewlake.sources.folded import MergeOnReadTable
from reviewlake.sources.lake import Lake
from tests import awkward
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a fixed path so every test directory importing this fixture configures the same session.
    scratch_dir = tmp_path_factory.getbasetemp() / "spark"
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # A half-hour UTC offset with daylight saving time exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture
def merge_at_every_batch(monkeypatch):
    """Force merge-on-read tables to compact on every batch instead of after hundreds."""
    monkeypatch.setattr(MergeOnReadTable, "max_contributions", 1)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Run a test on the sample tables, then on the edge-case tables with large-data query plans."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
