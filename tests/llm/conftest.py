import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Reduce shuffle partitions, since inputs are tiny and each partition costs a Python task."""
    settings({"spark.sql.shuffle.partitions": "2"})
