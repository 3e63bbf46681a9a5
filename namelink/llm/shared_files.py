"""Access shared cluster storage from Python workers, where the Hadoop FileSystem API is unavailable."""

from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path."""
    scheme, _, path = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
