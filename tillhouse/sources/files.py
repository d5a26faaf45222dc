"""Helpers for folder listings and small marker files on any Hadoop file system configured in Spark."""

import re
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def child(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``. Names may come from a source system, so path traversal is rejected."""
    if name in ("", ".", "..") or re.search(r"[/\\:]", name):
        raise ValueError(f"{name!r} cannot be used as the name of a file or table")
    return f"{folder.rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` for readers that treat every path as a pattern."""
    return re.sub(r"([*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_distinct_folders(spark: SparkSession, *folders: str) -> None:
    """Raise if any two folders have the same qualified path, since copying a table onto itself would destroy it."""
    if len({qualify_path(spark, folder) for folder in folders}) < len(folders):
        raise ValueError(f"{', '.join(folders)} must be different folders")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or of all files under a folder, or 0 if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and folders in ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_stems(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Return the names in ``folder`` that end in ``suffix``, with the suffix removed."""
    return [
        name.removesuffix(suffix)
        for name in list_names(spark, folder)
        if name.endswith(suffix)
    ]


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip this file name as hidden."""
    return path.rstrip("/").rpartition("/")[2].startswith(("_", "."))


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, path),
        *_get_fs_and_path(spark, new_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Use only on a uniquely named folder that the caller just created."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temp file and renaming it. Raise if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")
