"""Readers for the landed source tables.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; column selection and filters placed on it later are pushed
into the Parquet scan by Catalyst.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.schema import RAW_COLUMNS


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def is_path(source: str) -> bool:
    """Whether a source is a path of Parquet files rather than a catalog name."""
    return "/" in source or source.endswith(".parquet")


def landed_path(base_dir: str, name: str = "credit_app_raw") -> str:
    """Where a landed table lies in its folder."""
    return _path(base_dir, name)


def scan_applications(spark: SparkSession, source: str) -> DataFrame:
    """Read a raw application table by catalog name or by path.

    The nine landed columns are required by name; their order in the
    source does not matter and extra columns are kept for the caller.
    """
    df = spark.read.parquet(source) if is_path(source) else spark.table(source)
    missing = [c for c in RAW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"application source {source!r} lacks columns {missing}")
    return df


def landed_version(spark: SparkSession, base_dir: str, name: str = "credit_app_raw") -> str:
    """Names a landed table as it is now: its path, size and time of last change."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_path(base_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(path)
    return f"{status.getPath()} {fs.getContentSummary(path).getLength()} {status.getModificationTime()}"


def read_credit_app_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed application records (nine columns plus ingested_at)."""
    return scan_applications(spark, _path(base_dir, "credit_app_raw"))


def read_app_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change feed of applications (feed_seq, op, changed_at + raw columns)."""
    return spark.read.parquet(_path(base_dir, "app_status_feed"))


def read_crm_extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of CRM CSV extract files (file_name, line_no, line)."""
    return spark.read.parquet(_path(base_dir, "crm_extract_line"))


def read_store_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch dimension (one row per cod_store)."""
    return spark.read.parquet(_path(base_dir, "store_branch"))
