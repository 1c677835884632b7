"""Gold job: rebuild one table of the star schema from silver."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.jobs.settings import JobSettings
from reelmart.sources.stored import StoredTable


def rebuild(
    build: Callable[..., DataFrame], spark: SparkSession, job: JobSettings
) -> dict[str, int]:
    """Overwrite the target with the result of applying ``build`` to the job's silver ``sources``.

    Skips the write if the sources are unchanged since the last rebuild, unless ``force`` is set.
    """
    target = StoredTable(spark, job.path("target"))
    sources = [StoredTable(spark, job.resolve(path)) for path in job["sources"]]
    lineage = {
        "task": job["task"],
        "sources": [source.describe().version for source in sources],
    }
    table_info = target.prepare()
    if table_info.origin == lineage and not job.get("force"):
        return {"total": table_info.rows, "written": 0}
    row_count = target.replace(build(*(source.read() for source in sources)), lineage)
    return {"total": row_count, "written": row_count}
