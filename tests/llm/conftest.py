import pytest

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since task overhead dominates multi-stage jobs on tiny inputs."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, "3")
    yield
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)
