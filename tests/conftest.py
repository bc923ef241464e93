"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from casemart.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="casemart-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rules(spark, data_root):
    from casemart.operators.lookup import prepare_rules
    from casemart.sources.feed import read_rules, table_path

    return prepare_rules(read_rules(spark, table_path(f"{data_root}/sf0.001", "category_rules")))
