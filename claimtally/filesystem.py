"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _resolve_path(spark: SparkSession, location: str):
    path = _get_hadoop_class(spark, "fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the folder doesn't exist."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = fs.listStatus(path, _get_hadoop_class(spark, "fs.GlobFilter")(pattern))
    return sorted(entry.getPath().getName() for entry in entries)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = _resolve_path(spark, location)
    fs.create(path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if ``target`` already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file over ``target``, atomically if the file system supports it."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(
        fs.makeQualified(source_path), fs.makeQualified(target_path), options
    )


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a UTF-8 file, overwriting any existing content."""
    fs, path = _resolve_path(spark, location)
    stream = fs.create(path, True)
    stream.write(text.encode())
    stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small UTF-8 file, or return None if it doesn't exist."""
    fs, path = _resolve_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    content = stream.readAllBytes()
    stream.close()
    return content.decode()


def copy_file(
    spark: SparkSession, source: str, target: str, n_bytes: int | None = None
) -> None:
    """Stream a file, or its first ``n_bytes``, to ``target``, which must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    bytes_to_copy = file_size(spark, source) if n_bytes is None else n_bytes
    reader = fs.open(source_path)
    writer = fs.create(_resolve_path(spark, target)[1], False)
    spark._jvm.org.apache.commons.io.IOUtils.copyLarge(reader, writer, 0, bytes_to_copy)
    reader.close()
    writer.close()


def truncate_last_byte(spark: SparkSession, draft: str) -> str:
    """Remove the last byte of a staging file just written by this run and return the resulting path.

    Truncates in place if the file system supports it; otherwise writes a truncated copy in the same folder.
    """
    fs, path = _resolve_path(spark, draft)
    n_bytes = file_size(spark, draft) - 1
    if (
        fs.hasPathCapability(path, "fs.capability.paths.truncate")
        and fs.getScheme() != "file"
    ):
        fs.truncate(path, n_bytes)
        return draft
    copy_file(spark, draft, f"{draft}.short", n_bytes)
    return f"{draft}.short"


def file_size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes."""
    fs, path = _resolve_path(spark, location)
    return fs.getFileStatus(path).getLen()


def create_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Create a scratch folder that is deleted on application exit, failing if it already exists."""
    fs, path = _resolve_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder immediately, but only if this application created it as a scratch folder."""
    fs, path = _resolve_path(spark, folder)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)
