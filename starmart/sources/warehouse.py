"""Versioned warehouse tables on plain Parquet.

Parquet folders cannot be updated in place, and overwriting a folder while a
plan still reads it destroys the data. Every write therefore goes to a new
folder, and becomes visible only when a row naming it is appended to the
warehouse's manifest, itself a Parquet table. A table's state is its last
``replace`` entry plus every later ``append`` entry and the last version of each
part written since, so a load stopped before
its commit leaves the previous tables readable, and a rerun writes a fresh
folder and commits it. A table that grows by appends is kept to few folders by
merging the newest of them.

Folders are named by table, kind and a fresh id; those of earlier versions are
never deleted, as a reader may still use them. One writer at a time is assumed:
the manifest is read before it is appended to.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("sequence", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("schema_json", T.StringType(), True),
    ]
)


# A version of one part of a table: it replaces that part's earlier version only.
PART = "part "

# A version that stands for the newest appended ones: "merge <how many> <level>".
MERGE = "merge "

# Path of a committed version that holds no rows and no folder.
EMPTY = ""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and scratch warehouses live there.
    On a local master with no setting, a private folder is created and set;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="starmart-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Folders of intermediate tables to delete when the current job ends; None where results may still read them.
_INTERMEDIATE: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def frees_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Delete the tables that ``kept`` writes during ``job`` when it ends, also when it fails.

    For jobs whose results no longer depend on them, such as loads that commit
    their tables. The job's first argument is the Spark session.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        folders: list[str] = []
        before = _INTERMEDIATE.set(folders)
        try:
            return job(spark, *args, **options)
        finally:
            _INTERMEDIATE.reset(before)
            for folder in folders:
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    return run


def kept(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` computed once, as a table in a fresh shared folder.

    Several results can then be taken from it without deriving it again, each
    reading only its own columns, and a lost executor costs no recomputation.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    if (folders := _INTERMEDIATE.get()) is not None:
        folders.append(folder)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class Staged:
    """A written but not yet committed table version."""

    table: str
    kind: str
    path: str
    schema: T.StructType


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at one folder, with a manifest of committed versions."""

    spark: SparkSession
    root: str

    @property
    def manifest_path(self) -> str:
        return f"{self.root.rstrip('/')}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as err:  # a missing manifest means an empty warehouse
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _entries(self, table: str) -> list[tuple[str, str, str]]:
        """(kind, path) of the table's live entries, oldest first.

        The manifest holds one small row per commit, so collecting the rows of
        one table is bounded by the number of loads, not by data volume.
        """
        m = self._manifest()
        if m is None:
            return []
        rows = (
            m.where(F.col("table_name") == table)
            .orderBy("sequence")
            .select("kind", "path", "batch_id", "schema_json")
            .collect()
        )
        live: list[tuple[str, str, str]] = []
        batches: set[int] = set()
        for kind, path, batch_id, schema_json in rows:
            if kind == "replace":
                live, batches = [(kind, path, schema_json)], set()
            elif kind.startswith(PART):
                live = [e for e in live if e[0] != kind] + [(kind, path, schema_json)]
            elif kind.startswith(MERGE):
                live = live[: -int(kind.split()[1])] + [(kind, path, schema_json)]
            elif batch_id is None or batch_id not in batches:
                # A replayed batch may commit twice; its first commit counts.
                live.append((kind, path, schema_json))
                if batch_id is not None:
                    batches.add(batch_id)
        return live

    def committed_batch(self, table: str, batch_id: int) -> bool:
        """True when ``batch_id`` has already been appended to ``table``."""
        m = self._manifest()
        if m is None:
            return False
        hit = m.where((F.col("table_name") == table) & (F.col("batch_id") == F.lit(batch_id))).limit(1)
        return bool(hit.collect())

    def exists(self, table: str) -> bool:
        return bool(self._entries(table))

    def due_to_merge(self, table: str, fan_in: int) -> tuple[int, int]:
        """How many of the newest folders to merge into one, and its level; (0, 0) when none are due.

        ``fan_in`` folders of one level make one of the next, so a row is
        rewritten once per level and the number of folders grows with the
        logarithm of the number of appends.
        """
        levels = [int(kind.split()[2]) if kind.startswith(MERGE) else 0 for kind, *_ in self._entries(table)]
        n = level = 0
        while True:
            rest = levels[: len(levels) - n]
            same = next((i for i, x in enumerate(reversed(rest)) if x != level), len(rest))
            if same + (n > 0) < fan_in:
                return n, level
            n, level = n + same, level + 1

    def _next_sequence(self) -> int:
        m = self._manifest()
        if m is None:
            return 1
        top = m.agg(F.max("sequence")).first()[0]
        return (top or 0) + 1

    def commit(self, *staged: "Staged", batch_id: int | None = None) -> None:
        """Make staged versions visible, all in one manifest write."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        seq = self._next_sequence()
        rows = [
            (st.table, st.kind, st.path, now, seq + i, batch_id, st.schema.json()) for i, st in enumerate(staged)
        ]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )

    def stage(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        *,
        append: bool = False,
        part: str | None = None,
        merged: tuple[int, int] | None = None,
    ) -> "Staged":
        """Write ``df`` to a new folder without making it visible yet.

        With ``part``, the rows replace only what was last committed for that
        part of the table; other parts keep their folders. With ``merged``, as
        ``due_to_merge`` gives it, they replace that many of the newest folders.
        """
        kind = f"{PART}{part}" if part else "append" if append else "replace"
        if merged:
            kind = f"{MERGE}{merged[0]} {merged[1]}"
        path = f"{self.root.rstrip('/')}/{table}/{kind.replace(' ', '-')}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return Staged(table, kind, path, df.schema)

    def stage_apart(
        self,
        df: DataFrame,
        table: str,
        apart: Sequence[str],
        partition_by: Sequence[str] = (),
        *,
        part: Callable[..., str] | None = None,
    ) -> dict[tuple, "Staged"]:
        """Write ``df`` once, as one version for each value of the columns ``apart``, to be committed on its own.

        The versions do not hold these columns. Each is appended to the table or,
        with ``part``, replaces the part that the function names for its values.
        """
        path = f"{self.root.rstrip('/')}/{table}/apart-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy(*apart, *partition_by).parquet(path)
        schema = T.StructType([f for f in df.schema if f.name not in apart])
        found = self.spark.read.schema(df.schema).parquet(path).select(*apart).distinct().collect()
        return {
            tuple(values): Staged(
                table, f"{PART}{part(*values)}" if part else "append",
                "/".join([path, *[f"{c}={v}" for c, v in zip(apart, values)]]), schema,
            )
            for values in found
        }

    def read_staged(self, staged: "Staged") -> DataFrame:
        return self.spark.read.schema(staged.schema).parquet(staged.path)

    def read_table(self, table: str, schema: T.StructType | None = None, newest: int = 0) -> DataFrame:
        """Scan the committed state of a table under its declared schema.

        Without ``schema``, the schema recorded by the latest commit is used,
        so empty versions read as empty tables. ``newest`` reads only that many
        of the folders committed last.
        """
        entries = self._entries(table)[-newest:]
        if not entries:
            raise KeyError(f"table {table} has not been written")
        if schema is None:
            schema = T.StructType.fromJson(json.loads(entries[-1][2]))
        paths = [p for _, p, _ in entries if p != EMPTY]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return _read_paths(self.spark, paths, schema)

    def write_table(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        *,
        append: bool = False,
        batch_id: int | None = None,
    ) -> str:
        """Write ``df`` to a new folder and commit it as the table's new state.

        ``append=True`` adds the rows to the committed state instead of
        replacing it; ``batch_id`` tags an appended micro-batch so a replay
        of the same batch is counted once.
        """
        staged = self.stage(df, table, partition_by, append=append)
        self.commit(staged, batch_id=batch_id)
        return staged.path

    def reset_tables(self, schemas: dict[str, T.StructType], partition_by: dict[str, Sequence[str]] | None = None) -> None:
        """Create or empty tables: commit an empty version of each, all at once.

        An empty version is a manifest entry without a folder, so emptying a
        table writes no data files.
        """
        self.commit(*[Staged(table, "replace", EMPTY, schema) for table, schema in schemas.items()])


def _read_paths(spark: SparkSession, paths: list[str], schema: T.StructType | None) -> DataFrame:
    """The live folders of a table, each scanned with its own partition layout."""
    frames = []
    for p in paths:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        frames.append(reader.parquet(p))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
