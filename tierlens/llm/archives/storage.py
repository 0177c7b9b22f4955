"""Access files on shared storage from inside a Spark task."""

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return LocalFileSystem(), path
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)
