"""File operations used by jobs, on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Entry names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern. Much cheaper than listing their names."""
        return len(self._fs.globStatus(self._locate(pattern)) or [])

    def numbers(self, pattern: str, upper_bound: int | None = None) -> list[int]:
        """Return the integers matched by ``*`` in a glob pattern, in ascending order. ``upper_bound`` is exclusive."""
        prefix, suffix = pattern.split("*")
        numbers = (
            int(name.removeprefix(prefix).removesuffix(suffix))
            for name in self.names(pattern)
        )
        return sorted(
            number for number in numbers if upper_bound is None or number < upper_bound
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and track it, so that this instance can safely discard it later."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def stage(self) -> str:
        """Return a unique staging path, which Spark readers ignore until it is published."""
        return self.new_name("_staging/")

    def publish(self, staging_name: str, name: str) -> None:
        """Commit staged output to ``name`` with a single rename, unless an earlier attempt already committed it."""
        target = self._locate(name)
        if self._fs.exists(target):
            return
        if "/" in name:
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._locate(staging_name), target):
            raise OSError(f"Could not publish {self.child(name)}")
        self._made.discard(staging_name)
        self._made.add(name)

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file via staging, so readers never see a partial write. An existing file is kept."""
        staging_name = self.stage()
        self.write_text(staging_name, text)
        self.publish(staging_name, name)
        self.discard(staging_name)

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance generated its name or published it."""
        if name in self._made:
            self._made.remove(name)
            self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
