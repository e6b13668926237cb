import pytest

from tierwise.llm.corpus import add_package_to_worker_path


@pytest.fixture(scope="session", autouse=True)
def importable_on_workers(spark):
    add_package_to_worker_path(spark)
