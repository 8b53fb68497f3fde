"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Success markers and checksum files that Hadoop writes alongside its output.
_METADATA_FILE_PATTERN = re.compile(r"(^|/)_SUCCESS$|\.crc$")


def escape_glob(path: str) -> str:
    """Escape the characters that Spark would read as a glob."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def make_staging_name() -> str:
    """Return a unique name for staged output. Spark's readers skip names that begin with an underscore."""
    return f"_draft-{uuid4().hex}"


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path(self.path).getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def hidden(self) -> list[str]:
        """Recursively list the non-empty hidden entries that Spark's readers skip, excluding Hadoop metadata files."""
        if self._fs.isFile(self._at("")):
            return [name for name in self.names() if name.startswith(("_", "."))]
        root, hidden_paths, glob_prefix = (
            self._fs.makeQualified(self._at("")).toString().rstrip("/") + "/",
            [],
            "",
        )
        while self._matching(f"{glob_prefix}*"):
            hidden_paths += [
                entry.getPath().toString().removeprefix(root)
                for entry in self._matching(f"{glob_prefix}[_.]*")
            ]
            glob_prefix += "*/"
        return sorted(
            name
            for name in hidden_paths
            if self.size(name) and not _METADATA_FILE_PATTERN.search(name)
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot move {self / name} to {self / new_name}")

    def merge_into(self, name: str, new_name: str) -> None:
        """Move a folder, or resume an interrupted move on a store without atomic directory renames."""
        if not self.exists(new_name):
            self.move(name, new_name)
        elif self._fs.getFileStatus(self._at(name)).isDirectory():
            for entry in self.names(name):
                self.merge_into(f"{name}/{entry}", f"{new_name}/{entry}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str, replace: bool = False) -> None:
        """Write a small file to a staging path and rename it, so readers never see a partial write."""
        staging_name = make_staging_name()
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if replace and self.exists(name):
            self._move_over(staging_name, name)
        else:
            self.move(staging_name, name)

    def _move_over(self, name: str, new_name: str) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._settings)
        context.rename(self._at(name), self._at(new_name), options)

    def _matching(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _at(self, name: str):
        return self._hadoop_path(self / name)


class ManagedFolder(Folder):
    """A folder that tracks the entries this instance named or wrote, and can delete only those."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own_names: set[str] = set()

    def new_name(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._own_names.add(name)
        return name

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, unless removed earlier."""
        name = self.new_name(prefix)
        self.create(name)
        self._fs.deleteOnExit(self._at(name))
        return self / name

    def write_new(self, name: str, text: str) -> None:
        """Write a file that must not exist yet."""
        self.write_text(name, text)
        self._own_names.add(name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry, tracking the new name only if this instance owned the old one."""
        super().move(name, new_name)
        if name in self._own_names:
            self._own_names ^= {name, new_name}

    def remove_own(self, keep: set[str]) -> None:
        """Delete the entries owned by this instance, except those in `keep`."""
        self.remove_if_own(self._own_names - keep)

    def remove_if_own(self, names: set[str]) -> None:
        for name in self._own_names & names:
            self._fs.delete(self._at(name), True)
            self._fs.cancelDeleteOnExit(self._at(name))
        self._own_names -= names
