"""File-based storage for job output tables.

Each write goes to a new directory, `<table>/<number>-<kind>-<origin>-<suffix>/`, and becomes visible only
once its commit marker is written. Nothing is overwritten, so an interrupted job leaves the previous
state readable and can safely be rerun. A table consists of its latest snapshot plus subsequent appends
and upserts, which are compacted as they accumulate.
"""

from __future__ import annotations

import json
import operator
import threading
from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.partitioning import lookup_join
from holdfast.parallel import map_concurrently
from holdfast.sources.digests import Digest, observe_digest
from holdfast.sources.records import collect_bounded, records_frame
from holdfast.sources.storage import (
    FileSystem,
    RunOwnedFolder,
    shared_folder,
    unique_suffix,
)

COMMIT_MARKER = "_commit.json"
SNAPSHOT = "snapshot"
ADDITION = "addition"
CHANGE = "change"
# Compaction threshold: the maximum number of append and upsert commits that a read has to merge.
MAX_PARTS = 24
# Keyed tables sort their files by this hash bucket of the key, so lookups can skip most Parquet pages.
BUCKET, BUCKETS = "_bucket", 4096

# The CSV options preserve surrounding whitespace, empty strings and nulls on a round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": r"\N",
    },
}

DIGEST_MAP_TYPE = "map<string, struct<rows bigint, columns int, sha256 string>>"
LINEAGE_FIELDS = f"stage string, inputs {DIGEST_MAP_TYPE}, outputs {DIGEST_MAP_TYPE}, details map<string, string>"


class MissingTable(LookupError):
    """Raised when a table was never written or its write was not committed."""


@dataclass(frozen=True, order=True)
class _Commit:
    number: int
    kind: str
    origin: str
    folder: str

    @classmethod
    def at(cls, folder: str) -> _Commit:
        """Parse a commit path. The origin is 'job', a micro-batch ID, or 'from<N>' if compacted from commit N on."""
        number, kind, origin, _ = _basename(folder).split("-")
        return cls(int(number), kind, origin, folder)

    @property
    def first(self) -> int:
        """The earliest commit number that this commit covers."""
        if self.kind == SNAPSHOT:
            return 0
        return (
            int(self.origin.removeprefix("from"))
            if self.origin.startswith("from")
            else self.number
        )


def _basename(folder: str) -> str:
    return folder.rsplit("/", 1)[1]


def _bucket(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int").alias(BUCKET)


class Warehouse:
    """Named tables under a root directory. Only one job may write to a given table at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at `root`, or create a new one in the shared directory."""
        self.spark = spark
        self.root = (
            root or f"{shared_folder(spark)}/holdfast/runs/{unique_suffix()}"
        ).rstrip("/")
        self._batch: str | None = None
        self._files = FileSystem(spark, self.root)
        self._locks: dict[str, threading.Lock] = {}
        self._batch_folders: dict[str, list[RunOwnedFolder]] = {}

    def for_batch(self, batch_id: int) -> Warehouse:
        """Return a view scoped to one micro-batch, making replays of that batch idempotent.

        The view reads tables as they were before the batch and skips writes the batch has already committed.
        Directories written by earlier batches of this run are deleted one batch after they are superseded.
        """
        view = copy(self)
        view._batch = str(batch_id)
        return view

    def new_folder(self, name: str) -> str:
        """Return a unique path for a non-table artifact."""
        return f"{self.root}/{name}-{unique_suffix()}"

    def exists(self, name: str) -> bool:
        return bool(self._current(name))

    def part_count(self, name: str) -> int:
        """Return the number of commits that a read of the table has to merge."""
        return len(self._current(name))

    def next_number(self, name: str) -> int:
        """Return the table's next commit number, which increases with every write."""
        return 1 + max((commit.number for commit in self._commits(name)), default=0)

    def location(self, name: str) -> str:
        """Return the directory of the table's latest commit."""
        return self._require(name)[-1].folder

    def read(self, name: str) -> DataFrame:
        return self._load(self._require(name))

    def rows_for(self, name: str, keys: DataFrame) -> DataFrame:
        """Return rows matching the distinct `keys`, with bucket pruning if the table is keyed on those columns."""
        commits, buckets = self._require(name), None
        if self._marker(commits[-1]).get("key") == keys.columns:
            buckets = [
                row[0]
                for row in collect_bounded(
                    keys.select(_bucket(keys.columns)).distinct(), "buckets"
                )
            ]
        df = self._load(commits, buckets)
        return lookup_join(df, keys, keys.columns, "left_semi").select(df.columns)

    def matching(self, name: str, filters: Mapping[str, Any]) -> DataFrame:
        """Return the rows that match every column-value pair in `filters`."""
        return self.read(name).filter(
            reduce(
                operator.and_, (F.col(key) == value for key, value in filters.items())
            )
        )

    def digest(self, name: str) -> Digest:
        """Return the digest recorded when the table was published with `traced=True`."""
        return Digest(**self._marker(self._require(name)[-1])["digest"])

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        traced: bool = False,
        key: list[str] | None = None,
    ) -> DataFrame:
        """Write `df` as a full snapshot of the table and read it back. `key` lists the lookup key columns."""
        return self._write(name, SNAPSHOT, df, key, partition_by, file_format, traced)

    def publish_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish multiple tables concurrently."""
        published_dfs = map_concurrently(
            self.spark, lambda name: self.publish(name, dfs[name]), dfs
        )
        return dict(zip(dfs, published_dfs))

    def append(
        self, name: str, df: DataFrame, key: list[str] | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and read back the appended rows."""
        return self._write(name, ADDITION, df, key)

    def upsert(self, name: str, df: DataFrame, key: list[str]) -> None:
        """Insert or replace rows by key without rewriting the table. Keys must be unique."""
        self._write(name, CHANGE, df, key)

    def append_absent(self, name: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Append rows whose key is not yet in the table and return the full table. Keys must be unique."""
        if not self.exists(name):
            return self.append(name, df, key)
        new_df = df.join(self.read(name), key, "left_anti").select(df.columns)
        # This check only joins the key columns, and avoids an empty commit on reruns.
        if not new_df.isEmpty():
            self.append(name, new_df)
        return self.read(name)

    def record(
        self, name: str, records: list[Mapping[str, Any]], schema_ddl: str
    ) -> DataFrame:
        """Append a small set of records to a log table with a `created_at` timestamp."""
        log_df = records_frame(self.spark, records, schema_ddl).withColumn(
            "created_at", F.current_timestamp()
        )
        return self.append(name, log_df)

    def log_lineage(
        self,
        stage: str,
        inputs: Mapping[str, Digest],
        outputs: Mapping[str, Digest],
        **details: Any,
    ) -> None:
        """Log a stage's inputs and outputs. Non-string details are serialized as JSON."""
        entry = {
            "stage": stage,
            "inputs": {name: asdict(digest) for name, digest in inputs.items()},
            "outputs": {name: asdict(digest) for name, digest in outputs.items()},
            "details": details,
        }
        self.record("lineage", [entry], LINEAGE_FIELDS)

    def _write(
        self,
        name: str,
        kind: str,
        df: DataFrame,
        key: list[str] | None,
        *commit_args: Any,
    ) -> DataFrame:
        with self._locks.setdefault(name, threading.Lock()):
            if batch_commits := [
                commit for commit in self._commits(name) if commit.origin == self._batch
            ]:
                return self._load(batch_commits)
            active_commits = self._current(name)
            self._retire(name, active_commits)
            if active_commits and kind != SNAPSHOT:
                key = self._marker(active_commits[-1]).get("key") or key
                self._compact(
                    name,
                    [commit for commit in active_commits if commit.kind != SNAPSHOT],
                    key,
                )
            return self._load(
                [self._commit(name, kind, self._batch or "job", df, key, *commit_args)]
            )

    def _commit(
        self,
        name: str,
        kind: str,
        origin: str,
        df: DataFrame,
        key: list[str] | None,
        partition_by: str | None = None,
        file_format: str = "parquet",
        traced: bool = False,
    ) -> _Commit:
        commit_dir = RunOwnedFolder(
            self.spark,
            f"{self.root}/{name}/{self.next_number(name):08d}-{kind}-{origin}-",
        )
        if self._batch is not None:
            self._batch_folders.setdefault(name, []).append(commit_dir)
        output_df, get_digest = observe_digest(df) if traced else (df, None)
        if key:
            output_df = output_df.select("*", _bucket(key)).sortWithinPartitions(BUCKET)
        output_df.write.save(
            commit_dir.folder,
            file_format,
            partitionBy=partition_by,
            **FORMAT_OPTIONS[file_format],
        )
        marker = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "key": key,
            "digest": asdict(get_digest()) if traced else None,
        }
        self._files.write_text(
            f"{commit_dir.folder}/{COMMIT_MARKER}", json.dumps(marker)
        )
        return _Commit.at(commit_dir.folder)

    def _compact(
        self, name: str, commits: list[_Commit], key: list[str] | None
    ) -> None:
        """Compact the most recent commits once there are `MAX_PARTS` of them.

        Leading commits that span more writes than all later ones combined are skipped to limit write amplification.
        """
        if len(commits) < MAX_PARTS:
            return
        while (
            len(commits) > 2
            and commits[0].number - commits[0].first
            > commits[-1].number - commits[0].number
        ):
            commits = commits[1:]
        kind = CHANGE if any(commit.kind == CHANGE for commit in commits) else ADDITION
        self._commit(name, kind, f"from{commits[0].first}", self._load(commits), key)

    def _retire(self, name: str, active_commits: list[_Commit]) -> None:
        active_names = {_basename(c.folder) for c in active_commits}
        owned_dirs = self._batch_folders.get(name, [])
        for stale_dir in [
            owned_dir
            for owned_dir in owned_dirs
            if _basename(owned_dir.folder) not in active_names
        ]:
            stale_dir.remove()
            owned_dirs.remove(stale_dir)

    def _commits(self, name: str) -> list[_Commit]:
        marker_paths = self._files.glob(f"{self.root}/{name}/*/{COMMIT_MARKER}")
        return sorted(
            _Commit.at(path.removesuffix(f"/{COMMIT_MARKER}")) for path in marker_paths
        )

    def _current(self, name: str) -> list[_Commit]:
        active_commits = []
        for commit in self._commits(name):
            if commit.origin != self._batch:
                active_commits = [
                    *(
                        earlier
                        for earlier in active_commits
                        if earlier.number < commit.first
                    ),
                    commit,
                ]
        return active_commits

    def _require(self, name: str) -> list[_Commit]:
        commits = self._current(name)
        if not commits:
            raise MissingTable(
                f"Table '{name}' in {self.root} is absent, or its write did not finish"
            )
        return commits

    def _marker(self, commit: _Commit) -> dict[str, Any]:
        return json.loads(self._files.read_text(f"{commit.folder}/{COMMIT_MARKER}"))

    def _load(
        self, commits: list[_Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        marker = self._marker(commits[-1])
        schema = StructType.fromJson(marker["schema"])
        key = marker.get("key")
        columns = [f"`{name}`" for name in schema.names]
        bucket_filter = "true"
        if buckets is not None:
            # Rows written before the table had a key have a null bucket.
            bucket_filter = f"{BUCKET} IS NULL OR {BUCKET} IN ({', '.join(map(str, buckets or [-1]))})"
            schema.add(BUCKET, "integer")

        def read(folders: list[str]) -> DataFrame:
            df = self.spark.read.load(
                folders, marker["format"], schema, **FORMAT_OPTIONS[marker["format"]]
            )
            return df.filter(bucket_filter)

        upsert_dirs = [commit.folder for commit in commits if commit.kind == CHANGE]
        base_dirs = [commit.folder for commit in commits if commit.kind != CHANGE]
        if not upsert_dirs:
            return read(base_dirs).selectExpr(*columns)
        latest = read(upsert_dirs)
        if len(upsert_dirs) > 1:
            # File paths sort in commit order.
            latest_row = F.max_by(F.struct(*columns), "_metadata.file_path")
            latest = latest.groupBy(*key).agg(latest_row.alias("row")).select("row.*")
        latest = latest.select(columns)
        return (
            read(base_dirs)
            .join(read(upsert_dirs), key, "left_anti")
            .select(columns)
            .union(latest)
            if base_dirs
            else latest
        )
