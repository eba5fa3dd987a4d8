"""Shared fixtures: one local Spark session and the folder of landed table sets.

``TEST_DATA_DIR`` names the folder holding the table sets (``sf0.001``,
``sf0.01``, ``sf0.1`` and ``odd``, the small set with NULLs and repeated rows
and keys); it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dashgov.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="dashgov-tests-")
    b = (SparkSession.builder.master("local[8]").appName("dashgov-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoints"))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints/rdd")
    yield s
    s.stop()
