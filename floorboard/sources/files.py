"""Small-file and directory operations through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the entry names in sorted order."""
        entries = (
            self._files.listStatus(self._at(subfolder)) if self.has(subfolder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self.has(name) and self._files.getFileStatus(self._at(name)).isFile()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename a file or directory, failing if the target exists."""
        target = self._at(new_name)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(f"{self.child(new_name)} was written by someone else")

    def _at(self, name: str):
        return self._to_path(self.child(name))


class RunFolder(Folder):
    """A per-run directory named with a random id. Only this type of folder can be deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, run_id: uuid.UUID
    ):
        super().__init__(spark, f"{str(parent).rstrip('/')}/{prefix}-{run_id.hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._to_path(self.path), True)
