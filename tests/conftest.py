"""Shared fixtures for the Spark session and test inputs."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, Phase, settings

from marginbook.plans import lookups
from marginbook.session import start_session
from tests import samples

# Each example triggers Spark jobs, so generate only a few and make each one a whole table.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Small test tables don't need large memory pages or the optimising JIT compiler.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def line_shuffles(spark, configure, monkeypatch):
    """Capture shuffles of full sale lines in every write plan, broadcasting only the rates."""
    shuffles, df_class = [], type(spark.range(0))
    original_write = df_class.write
    original_listed_rates = lookups.listed_rates

    def spy_on_write(df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffles.extend(re.findall(r"\) Exchange\nInput .*salesperson#.*\n(.*)", plan))
        return original_write.fget(df)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        lookups, "listed_rates", lambda df: original_listed_rates(df).hint("broadcast")
    )
    monkeypatch.setattr(df_class, "write", property(spy_on_write))
    return shuffles


@pytest.fixture(scope="module")
def pool():
    """Thread pool for running small jobs concurrently, as a single job leaves most cores idle."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    """The smallest sample tables, plus rows covering every edge case the jobs handle."""
    return samples.write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    """A source in which every input table is empty."""
    return samples.write_inputs(tmp_path_factory.mktemp("empty"))
