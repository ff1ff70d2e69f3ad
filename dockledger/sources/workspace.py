"""Storage locations for job outputs and intermediate tables.

Both are written to storage shared by all executors, so they survive executor loss.
"""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.folders import resolve_hadoop_path

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockledger-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a unique path under the shared folder.

    Jobs write named datasets inside it and never overwrite the folder itself.
    """
    if output:
        return str(output).rstrip("/")
    folder = f"{get_shared_folder(spark)}/dockledger-output-{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that is deleted when the Spark application exits."""
    folder = f"{get_shared_folder(spark)}/dockledger-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
