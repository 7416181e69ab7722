"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from itertools import chain, count

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and host Spark would use, for readers that have different defaults."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It appears atomically, even on object stores."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder rather than a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def find_unused_path(spark: SparkSession, path: str) -> str:
    """Return the first unused path among ``path``, ``path-2``, ``path-3``, ... so that job retries do not collide."""
    parent, _, name = path.rpartition("/")
    existing_names = set(list_names(spark, parent))
    candidates = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
    return f"{parent}/{next(candidate for candidate in candidates if candidate not in existing_names)}"
