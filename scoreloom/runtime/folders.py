"""Folder operations for any file system supported by the session's Hadoop configuration.

These helpers handle only file names, footers and small marker files. Bulk data goes through Spark.
"""

from contextlib import closing

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_GLOB_CHARACTERS = "\\*?[]{}"


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join(folder: str, *names: str) -> str:
    """Join path segments with forward slashes, as URIs require on every platform."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(
        f"\\{char}" if char in _GLOB_CHARACTERS else char for char in str(location)
    )


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a path's absolute URI, including the scheme, so it resolves the same on every node."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def is_complete(spark: SparkSession, dataset: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, join(dataset, _SUCCESS_MARKER))


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def count_parquet_rows(spark: SparkSession, file_uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    file_system, path = _get_fs_and_path(spark, spark._jvm.java.net.URI(file_uri))
    parquet = spark._jvm.org.apache.parquet
    input_file = parquet.hadoop.util.HadoopInputFile.fromPath(
        path, file_system.getConf()
    )
    options = parquet.HadoopReadOptions.builder(file_system.getConf()).build()
    with closing(parquet.hadoop.ParquetFileReader.open(input_file, options)) as reader:
        return reader.getRecordCount()


def _entries(spark: SparkSession, folder: str):
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.listStatus(path) if file_system.exists(path) else ()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders; empty if it does not exist."""
    entries = _entries(spark, folder)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files directly in a folder; empty if it does not exist."""
    return sorted(
        entry.getPath().getName() for entry in _entries(spark, folder) if entry.isFile()
    )


def fingerprint_parts(spark: SparkSession, dataset: str) -> str:
    """Return a fingerprint that changes on each Spark rewrite, as part file names are unique."""
    file_system, path = _get_fs_and_path(spark, join(escape_glob(dataset), "part-*"))
    part_files = file_system.globStatus(path)
    return (
        f"{len(part_files)} from {part_files[0].getPath().getName()}"
        if part_files
        else "none"
    )


def list_complete_datasets(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the completed Spark outputs in a folder.

    Like Spark's readers, this skips folders whose name starts with '_'.
    """
    file_system, path = _get_fs_and_path(
        spark, join(escape_glob(folder), "[^_]*", _SUCCESS_MARKER)
    )
    markers = file_system.globStatus(path) or ()
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    file_system, new_path = _get_fs_and_path(spark, destination)
    if file_system.exists(new_path):
        raise FileExistsError(destination)
    file_system.mkdirs(new_path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], new_path):
        raise OSError(f"could not rename {source} to {destination}")


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, path = _get_fs_and_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by ``create_temp_folder`` early. No-op for any other folder."""
    file_system, path = _get_fs_and_path(spark, folder)
    if file_system.cancelDeleteOnExit(path):
        file_system.delete(path, True)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)
