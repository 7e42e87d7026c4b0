import os

import hypothesis
import pytest

from petalvault import Key
from petalvault.operators import sizing
from petalvault.session import build_session, configured
from petalvault.settings import Settings
from petalvault.sources.scratch import scratch_scope
from petalvault.sources.warehouse import Table
from tests.support import odd_snapshot
from tests.support.aes_gcm import CURRENT_KEY

# Each example runs a Spark job over a whole batch of inputs, so a few examples are enough.
hypothesis.settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")

# These thresholds disable small-input optimizations and broadcasts, and split most keys.
CLUSTER_PLAN_CONFIG = {
    sizing.SMALL_INPUT_BYTES: -1,
    sizing.BROADCAST_BYTES: -1,
    sizing.ROWS_PER_TASK: 12,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        config={
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.driver.memory": "4g",
            # A UTC offset with a half hour exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_snapshot.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def mixed_dir(odd_dir, sample_dir, tmp_path_factory):
    return odd_snapshot.merge_snapshots(
        odd_dir, sample_dir, tmp_path_factory.mktemp("mixed")
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_snapshot.write(tmp_path_factory.mktemp("empty"), empty=True)


def pytest_addoption(parser):
    parser.addoption(
        "--snapshots",
        default="mixed",
        help="what the query tests run on, comma-separated: sample, odd, mixed (those two "
        "together), empty or a folder; a trailing + forces the plans for large inputs",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        snapshots = metafunc.config.getoption("snapshots").split(",")
        metafunc.parametrize("data_dir", snapshots, indirect=True)


@pytest.fixture
def data_dir(request, spark):
    name = request.param.removesuffix("+")
    snapshot_dir = (
        name if os.path.isabs(name) else request.getfixturevalue(f"{name}_dir")
    )
    with configured(
        spark, CLUSTER_PLAN_CONFIG if request.param.endswith("+") else {}
    ), scratch_scope():
        yield snapshot_dir


@pytest.fixture(params=["small input", "large input"])
def both_plans(request):
    if request.param == "large input":
        request.getfixturevalue("large_plans")


@pytest.fixture
def large_plans(spark):
    with configured(spark, CLUSTER_PLAN_CONFIG), scratch_scope():
        yield


@pytest.fixture
def key():
    return Key(CURRENT_KEY)


@pytest.fixture
def settings(tmp_path, key):
    table = Table(f"db_{os.urandom(8).hex()}", "flowers", str(tmp_path / "warehouse"))
    return Settings.under(str(tmp_path), key, table=table)
