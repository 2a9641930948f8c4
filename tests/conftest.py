import inspect
import os
import re
import sys
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from rangeledger.session import build_session
from rangeledger.sources.files import Folder
from rangeledger.sources.tables import Tables
from tests.dirty_desk import DirtyDataset
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Disable the optimising JIT compiler: it doesn't help on tiny tables, and its threads compete with the tests.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session with partition coalescing disabled and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables():
    return DirtyDataset(seed=1).tables


@pytest.fixture(scope="session")
def dirty_dir(spark, dirty_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("dirty"), **dirty_tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def stops():
    """Inject commit failures.

    Set ``stops[output_dir]`` to ``"before"`` or ``"after"`` to raise before or after the next commit to that folder.
    Use the key ``(output_dir, name)`` to target the first commit containing a table or mark with that name.
    """
    failpoints = {}
    original_publish_text = Folder.publish_text

    def publish_with_failpoint(folder, name, text):
        path = folder.path.removeprefix("file:")
        keys = [path, *((path, key) for key in re.findall(r'"(\w+)":', text))]
        failure_phase = next(
            (failpoints.pop(key) for key in keys if key in failpoints), None
        )
        if failure_phase != "before":
            original_publish_text(folder, name, text)
        if failure_phase:
            raise InterruptedError(f"stopped {failure_phase} the commit")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_with_failpoint)
        yield failpoints


@pytest.fixture(scope="session")
def reads():
    """Track reads: ``with reads(folder) as seen`` maps each table under a folder to the shards read, or "whole"."""
    reads_by_folder = {}
    original_read = Tables._read
    original_buckets = Tables.buckets

    def record_read(name, df):
        for path in df.inputFiles() if reads_by_folder else ():
            shard_match = re.search("/shard=([^/]+)/", path)
            for folder, shards_by_table in list(reads_by_folder.items()):
                if f"{folder}/" in path:
                    shards_by_table.setdefault(name, set()).add(
                        shard_match[1] if shard_match else "whole"
                    )
        return df

    @contextmanager
    def open_tracked_buckets(tables, name, *shards):
        with original_buckets(tables, name, *shards) as df:
            yield record_read(name, df)

    @contextmanager
    def track_reads(folder):
        yield reads_by_folder.setdefault(folder, {})
        del reads_by_folder[folder]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Tables,
            "_read",
            lambda tables, name, *shards: record_read(
                name, original_read(tables, name, *shards)
            ),
        )
        patch.setattr(Tables, "buckets", open_tracked_buckets)
        yield track_reads


@pytest.fixture(scope="session")
def thread_pool():
    """Yield a thread pool and a mapping from submitted tests to their futures."""
    # Shorten the GIL switch interval, or each JVM call would wait milliseconds behind a CPU-bound thread.
    sys.setswitchinterval(0.0002)
    pool = ThreadPoolExecutor(os.cpu_count())
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrent_run(request, thread_pool, tmp_path_factory):
    """Return this test's future. All selected ``concurrent`` tests in its directory are submitted together.

    A single job on small tables leaves most cores idle. Concurrent tests may use parameters, session-scoped fixtures
    from a ``conftest.py``, ``tmp_path`` and ``output_dir``.
    """

    def resolve_arguments(item):
        tmp_dir = tmp_path_factory.mktemp("concurrent")
        overrides = {"tmp_path": tmp_dir, "output_dir": str(tmp_dir / "output")}
        overrides |= item.callspec.params if hasattr(item, "callspec") else {}
        param_names = inspect.signature(item.obj).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in param_names
        }

    pool, futures = thread_pool
    if request.node not in futures:
        sibling_items = [
            item
            for item in request.session.items
            if item.path.parent == request.path.parent
        ]
        kwargs_by_item = {
            item: resolve_arguments(item)
            for item in sibling_items
            if item.get_closest_marker("concurrent")
        }
        slow_first = sorted(
            kwargs_by_item, key=lambda item: item.get_closest_marker("slow") is None
        )
        futures |= {
            item: pool.submit(item.obj, **kwargs_by_item[item]) for item in slow_first
        }
    return futures[request.node]


def pytest_collection_modifyitems(items):
    for item in items:
        if item.get_closest_marker("concurrent"):
            item.fixturenames = [*item.fixturenames, "concurrent_run"]


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if "concurrent_run" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["concurrent_run"].result()
    return True
