"""Versioned job output: named tables and JSON documents that are replaced atomically.

Each write goes to a new directory (``<root>/<name>/v00000001``, ``v00000002``, ...) and finishes by
creating a small commit file in it. Readers use the latest committed version. As a result, a rerun
supersedes earlier output, a failed job leaves earlier output readable, and a table can be rewritten
from itself. Nothing is ever deleted; cleaning up old versions is left to the directory's owner.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from classmill.session import new_scratch_path
from classmill.sources import filesystem

_COMMIT_FILE = "_commit.json"
_VERSION_PATTERN = "v" + "[0-9]" * 8

logger = logging.getLogger(__name__)


@dataclass
class Version:
    """A version's directory and its commit metadata (``notes``)."""

    path: str
    notes: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Store:
    """A versioned output directory that supports one writer at a time.

    ``root`` defaults to a new directory under the cluster's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the directory that holds everything stored under ``name``."""
        return f"{self.root}/{name}"

    def version_path(self, name: str, version_number: int) -> str:
        """Return a version's directory. Version numbers start at 1."""
        return f"{self.path(name)}/v{version_number:08d}"

    @contextmanager
    def publishing(self, name: str) -> Iterator[Version]:
        """Yield the next version for writing, and commit it if the block exits without an error."""
        latest_name = next(self._version_names(name), "v0")
        version = Version(self.version_path(name, int(latest_name[1:]) + 1))
        yield version
        metadata_json = json.dumps(version.notes, ensure_ascii=False)
        filesystem.create_text_file(
            self.spark, f"{version.path}/{_COMMIT_FILE}", metadata_json
        )

    def versions(self, name: str) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version_name in self._version_names(name):
            path = f"{self.path(name)}/{version_name}"
            commit_file = f"{path}/{_COMMIT_FILE}"
            if filesystem.exists(self.spark, commit_file):
                yield Version(
                    path, json.loads(filesystem.read_text(self.spark, commit_file))
                )

    def committed(self, name: str) -> list[str]:
        """List the committed version directories, oldest first, without opening any files."""
        pattern = f"{self.path(name)}/{_VERSION_PATTERN}/{_COMMIT_FILE}"
        return [
            posixpath.dirname(path)
            for path in filesystem.glob_paths(self.spark, pattern)
        ]

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return next(self.versions(name), None) is not None

    def current(self, name: str) -> Version:
        """Return the latest committed version."""
        version = next(self.versions(name), None)
        if version is None:
            raise FileNotFoundError(f"nothing is committed in {self.path(name)}")
        return version

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        measure: Mapping[str, Column] | None = None,
        **metadata,
    ) -> DataFrame:
        """Commit a new version of a Parquet table and return a DataFrame that reads it.

        ``measure`` maps metric names to aggregates observed during the write; see ``figures``. Any
        extra ``metadata`` is committed with the table; see ``load``.
        """
        with self.publishing(name) as version:
            version.notes.update(metadata, schema=df.schema.jsonValue())
            observation = Observation()
            if measure:
                metric_exprs = (
                    expr.alias(metric_name) for metric_name, expr in measure.items()
                )
                df = df.observe(observation, *metric_exprs)
            df.write.parquet(version.path, partitionBy=list(partition_by))
            version.notes["figures"] = observation.get if measure else {}
        return self._table(version)

    def write_small(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small table, such as a model or trial results, as a single file."""
        return self.write(name, df.coalesce(1))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self._table(self.current(name))

    def read_all(self, name: str) -> DataFrame:
        """Read all committed versions of an append-only table that adds one version per load."""
        return self._table(self.current(name), self.committed(name))

    def figures(self, name: str) -> dict:
        """Return the metrics observed when the current version of a table was written."""
        return self.current(name).notes["figures"]

    def save(self, name: str, document: Mapping) -> None:
        """Commit a small JSON document, such as a fitted model."""
        with self.publishing(name) as version:
            version.notes.update(document)

    def load(self, name: str) -> dict:
        """Load the current version of a document, or a table's commit metadata."""
        return self.current(name).notes

    def report(self, **metrics) -> None:
        """Log a job's metrics and save them as the ``report`` document."""
        logger.info("%s: %s", self.root, json.dumps(metrics, ensure_ascii=False))
        self.save("report", metrics)

    def _version_names(self, name: str) -> Iterator[str]:
        return filesystem.glob_names_descending(
            self.spark, f"{self.path(name)}/{_VERSION_PATTERN}"
        )

    def _table(self, version: Version, paths: Sequence[str] = ()) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        df = self.spark.read.schema(schema).parquet(*paths or [version.path])
        # Spark puts partition columns last on read, so restore the original column order.
        return df if df.columns == schema.names else df.select(*schema.names)


class Progress:
    """Resumable state of a long training run, stored as the ``progress`` document.

    ``subject`` identifies the run, for example by its settings and a digest of its training data.
    A checkpoint saved for a different subject is ignored.
    """

    def __init__(self, store: Store, *subject):
        self._store = store
        self._subject = repr(subject)

    def load(self) -> dict | None:
        """Return the latest saved state if its subject matches, otherwise None."""
        saved = next(self._store.versions("progress"), None)
        return (
            saved.notes["state"]
            if saved and saved.notes["subject"] == self._subject
            else None
        )

    def save(self, state: Mapping) -> None:
        """Replace the saved state."""
        self._store.save("progress", {"subject": self._subject, "state": state})

    def new_folder(self) -> str:
        """Return a unique path for a table a checkpoint references, kept as long as checkpoints."""
        return f"{self._store.path('progress_tables')}/{uuid.uuid4().hex}"
