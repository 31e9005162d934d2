"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A directory on a Hadoop-compatible file system. Entries are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def has_entries(self) -> bool:
        """Return whether the directory has any non-hidden entries, without a full listing."""
        fs, path = self._locate("")
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                return True
        return False

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._locate("")
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{name}.{uuid.uuid4().hex}"
        fs, path = self._locate(temp_name)
        stream = fs.create(path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry, failing if the destination already exists."""
        fs, source = self._locate(name)
        _, destination = target._locate(new_name)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise FileExistsError(
                f"Cannot move {self.path}/{name} to {target.path}/{new_name}."
            )

    def _locate(self, name: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
