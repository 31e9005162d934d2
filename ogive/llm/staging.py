"""Staging of intermediate tables between the steps of a long-running job."""

import uuid

from pyspark.sql import DataFrame

from ogive.session import temporary_default_settings, get_shared_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the application's shared folder and read it back.

    This lets later steps survive executor loss. Spark also deletes the upstream shuffle files immediately, so their
    disk usage does not accumulate across steps.
    """
    spark = df.sparkSession
    path = f"{get_shared_folder(spark)}/staged/{uuid.uuid4().hex}"
    with temporary_default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
