import base64
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from roadworthy.catalogue import JOBS
from roadworthy.session import build_session
from tests.support.awkward import awkward_tables
from tests.support.brute_force import PSEUDONYM_SECRET, ReferenceJobs
from tests.support.fernet import KEYS
from tests.support.tables import collect_rows, get_shared_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    secret_conf = {
        f"spark.roadworthy.secret.{name}": base64.urlsafe_b64encode(key).decode()
        for name, key in KEYS.items()
    }
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The suite has many small tests, so tune the JVM for fast JIT compilation.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
            # Use a large, fractional-hour UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.roadworthy.secret.pseudonym": PSEUDONYM_SECRET,
            **secret_conf,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return a function that loads a dataset by name, as a ``ReferenceJobs`` bound to its ``data_dir``."""

    @cache
    def load_dataset(name):
        if name.startswith("sf"):
            return ReferenceJobs(get_shared_data_dir(name))
        tables = {"awkward": awkward_tables, "empty": dict}[name]()
        return ReferenceJobs(write_tables(tmp_path_factory.mktemp(name), **tables))

    return load_dataset


@pytest.fixture(scope="session")
def awkward(datasets):
    return datasets("awkward")


@pytest.fixture(scope="session")
def results(request, spark, datasets):
    """Return a function that looks up a job's output columns and rows for a dataset, using default options.

    The jobs needed by the selected tests run concurrently, since each is too small to keep the cores busy.
    """

    def run_job(job, data_dir):
        df = JOBS[job](spark, data_dir)
        return df.columns, collect_rows(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    required_runs = sorted({(case["job"], case["dataset"]) for case in cases})
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (job, dataset): pool.submit(run_job, job, datasets(dataset).data_dir)
            for job, dataset in required_runs
        }
    return lambda job, dataset: futures[job, dataset].result()
