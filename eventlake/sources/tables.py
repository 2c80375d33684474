"""Reading and writing tables by path.

Tables are folders (or single files) of Parquet by default.  A table may be
spread over several folders: read-only base folders holding what was landed
before, plus one folder this process appends to.  That is how the insert-only
silver table and the append-only run history grow without rewriting a file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# What opening a table that is missing or cannot be read raises.
READ_ERRORS = (AnalysisException, Py4JJavaError, OSError)


def is_damaged_file(error: Py4JJavaError) -> bool:
    """Whether a Spark job failed because a data file cannot be read."""
    return "FAILED_READ_FILE" in str(error) or "CANNOT_READ_FILE_FOOTER" in str(error)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
               merge_schema: bool = False) -> DataFrame:
    """Current contents of a table at ``path``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def scan_parquet(spark: SparkSession, *paths: str, merge_schema: bool = False) -> DataFrame:
    """Parquet files by path or glob; several paths are read as one table."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(*paths)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds at least one Parquet data file (a table was created there)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def write_small_text(spark: SparkSession, path: str, text: str) -> str:
    """Write one small text file (a marker or state record) through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return path


def read_small_texts(spark: SparkSession, pattern: str) -> dict[str, str]:
    """The small text files that match a glob pattern, by path; they may be hidden from table readers."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    texts = {}
    for status in fs.globStatus(place) or []:
        stream = fs.open(status.getPath())
        try:
            texts[status.getPath().toString()] = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
    return texts


def materialize_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Create or fully replace the table at ``path`` with ``df``."""
    df.write.format(fmt).mode("overwrite").save(path)
    return path


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table read as the union of read-only ``base_paths`` and an ``append_path``.

    Only ``append_path`` is ever written, and only by appending, so rows that
    were stored before are never rewritten.  ``schema`` fixes the columns that
    readers see; appended files may add columns (read as NULL elsewhere).
    """

    append_path: str
    base_paths: tuple[str, ...] = field(default_factory=tuple)
    schema: T.StructType | None = None

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.paths(spark))

    def paths(self, spark: SparkSession) -> list[str]:
        return [p for p in (*self.base_paths, self.append_path) if has_data_files(spark, p)]

    def read(self, spark: SparkSession, merge_schema: bool = True) -> DataFrame:
        paths = self.paths(spark)
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"table at {self.append_path} has no data yet")
            return spark.createDataFrame([], self.schema)
        df = scan_parquet(spark, *paths, merge_schema=merge_schema)
        if self.schema is not None:
            df = df.select(*self.schema.fieldNames())
        return df

    def read_appended(self, spark: SparkSession) -> DataFrame:
        return scan_parquet(spark, self.append_path, merge_schema=True)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.append_path)

    @classmethod
    def over(cls, append_path: str, base_paths: Sequence[str] = (), schema: T.StructType | None = None):
        return cls(append_path=append_path, base_paths=tuple(base_paths), schema=schema)


class SchemaConflict(ValueError):
    """An append would change the type of a column the table already has."""


def append_evolving(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Append ``df`` to the table at ``path``; new columns are accepted, type changes refused.

    Earlier files are never rewritten; readers use ``mergeSchema`` so older
    rows read new columns as NULL.  A refused append writes nothing.
    """
    if has_data_files(spark, path):
        existing = {f.name: f.dataType for f in scan_parquet(spark, path, merge_schema=True).schema.fields}
        changed = [f.name for f in df.schema.fields if f.name in existing and existing[f.name] != f.dataType]
        if changed:
            raise SchemaConflict(f"append would change the type of {', '.join(changed)}")
    df.write.mode("append").parquet(path)
    return path
