import os
import tempfile

import pandas as pd
import pytest

from quarry.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="quarry-test-warehouse-")
    return local_session(cores=4, shuffle_partitions=4, conf={"spark.sql.warehouse.dir": warehouse})


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


def read_pandas(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))
