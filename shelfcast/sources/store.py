"""Append-only state storage, so that a failed run leaves the previous state readable.

Every write goes to a new numbered directory and becomes visible once its ``_COMMITTED`` marker
file exists::

    ledger/commit=00000001-full-unlabelled-5f0c.../
    ledger/commit=00000002-more-<label>-a41e.../

A ``full`` commit supersedes all earlier commits, and a ``fold`` (compaction) supersedes all but the
oldest active one. Nothing is renamed, overwritten or deleted, which also keeps concurrent readers
safe. Each location supports only one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from itertools import chain, count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfcast.functions.values import literal
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.folders import HadoopPath

_COMMIT_PREFIX = "commit="
_COMMIT_MARKER = "_COMMITTED"
_DATE_COLUMN = "time_key"
_MAX_DATE_RANGES = 64


class _Commit(NamedTuple):
    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return _COMMIT_PREFIX + "-".join(self)


class CommitLog(HadoopPath):
    """A log of numbered commits to one location, in any file format.

    The directory is listed once. As the only writer, an instance then tracks commits in memory, so
    the cost of a micro-batch does not grow with the age of its stream.
    """

    def write(
        self,
        write_fn: Callable[[str], None],
        *,
        full: bool = False,
        label: str | None = None,
    ) -> str:
        """Write a new commit with ``write_fn`` (such as ``df.write.parquet``) and return its path.

        The write is skipped if its ``label`` (letters, digits, underscores) was already committed,
        which makes replaying a micro-batch idempotent.
        """
        existing_commit = next(
            filter(self._finished, self._attempts.get(label, ())), None
        )
        if existing_commit:
            return self._path(existing_commit)
        return self._commit(write_fn, "full" if full else "more", label)

    def fold(self, write_fn: Callable[[str], None]) -> str:
        """Write a compacted commit that supersedes all active commits except the oldest."""
        return self._commit(write_fn, "fold", None)

    def current(self) -> list[str]:
        """Return the paths of the active (completed, not superseded) commits, oldest first."""
        return [self._path(commit) for commit in self._current]

    def _commit(
        self, write_fn: Callable[[str], None], kind: str, label: str | None
    ) -> str:
        number = int(self._current[-1].number) + 1 if self._current else 1
        commit = _Commit(f"{number:08d}", kind, label or "unlabelled", uuid4().hex)
        self._attempts[commit.label].append(commit)
        write_fn(self._path(commit))
        self.touch(f"{commit.name}/{_COMMIT_MARKER}")
        self._current = _apply_commit(self._current, commit)
        return self._path(commit)

    @cached_property
    def _attempts(self) -> dict[str, list[_Commit]]:
        """All commit attempts, including incomplete ones, grouped by label."""
        attempts = defaultdict(list)
        for name in (name for name in self.names() if name.startswith(_COMMIT_PREFIX)):
            commit = _Commit(*name.removeprefix(_COMMIT_PREFIX).split("-"))
            attempts[commit.label].append(commit)
        return attempts

    @cached_property
    def _current(self) -> list[_Commit]:
        commits_since_full = []
        for commit in filter(
            self._finished, sorted(chain(*self._attempts.values()), reverse=True)
        ):
            commits_since_full.append(commit)
            if commit.kind == "full":
                break
        return reduce(_apply_commit, reversed(commits_since_full), [])

    def _finished(self, commit: _Commit) -> bool:
        return self.holds(f"{commit.name}/{_COMMIT_MARKER}")

    def _path(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.name}"


def _apply_commit(current: list[_Commit], commit: _Commit) -> list[_Commit]:
    current[{"full": 0, "fold": 1}.get(commit.kind, len(current)) :] = [commit]
    return current


class Table:
    """A Parquet table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self.commits.current())

    def read(self) -> DataFrame:
        return self._scan(self.commits.current()).drop("commit")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._write(df, full=True)

    def add(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` in one commit and return its rows read back from storage."""
        return self._write(df, label=label)

    def lacking(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not in the table yet."""
        if not self.exists():
            return df
        return df.join(self.read(), list(key), "left_anti").selectExpr(*df.columns)

    def _write(
        self, df: DataFrame, full: bool = False, label: str | None = None
    ) -> DataFrame:
        path = self.commits.write(self._writer(df).parquet, full=full, label=label)
        self._schema = df.schema
        return self._scan([path]).selectExpr(*df.columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given commits, with a ``commit`` partition column that sorts in commit order."""
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.commits.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.option("basePath", self.commits.path).parquet(*paths)


class KeyedTable(Table):
    """A table with one row per non-null key, where added rows are upserted by key.

    An upsert writes only the changed rows. After ``max_upserts`` upsert commits they are compacted
    into one, so a read never has to merge more than that many; the base commit is rewritten only
    once the upserts are at least as large as it is. If the key includes ``time_key``, files are
    sorted by it so that lookups can skip dates they do not need.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_upserts: int = 50
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.max_upserts = max_upserts

    def add(self, df: DataFrame, label: str | None = None) -> DataFrame:
        if len(self.commits.current()) > self.max_upserts:
            self._compact()
        return super().add(df, label)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to ``among`` on its key columns."""
        paths = self.commits.current()
        if among is not None:
            join_keys = [name for name in self.key if name in among.columns]
            df = self._scan(paths).filter(
                build_date_predicate(among) if _DATE_COLUMN in join_keys else "true"
            )
            keys_df = project(among, *join_keys).distinct()
            if join_keys == self.key:
                # A full key has one row per commit, so it cannot be skewed. Joining directly on its
                # columns lets the deduplication reuse the join's partitioning and sort order.
                df = df.join(keys_df, join_keys, "left_semi").select(*df.columns)
            else:
                df = lookup_join(df, keys_df, join_keys, "left_semi")
            return self._newest(df) if len(paths) > 1 else df.drop("commit")
        base_df = self._scan(paths[:1]).drop("commit")
        if len(paths) == 1:
            return base_df
        upserts_df = self._newest(self._scan(paths[1:]))
        unchanged_df = base_df.join(upserts_df, self.key, "left_anti")
        return unchanged_df.unionByName(upserts_df).selectExpr(*base_df.columns)

    def _compact(self) -> None:
        paths = self.commits.current()
        base_size, *upsert_sizes = (
            HadoopPath(self.spark, path).size() for path in paths
        )
        if sum(upsert_sizes) >= base_size:
            self.replace(self.read())
        else:
            self.commits.fold(self._writer(self._newest(self._scan(paths[1:]))).parquet)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.sortWithinPartitions(_DATE_COLUMN) if _DATE_COLUMN in self.key else df
        ).write

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "commit"]
        versioned_df = assign(df, commit="bigint(substring_index(commit, '-', 1))")
        agg_exprs = {
            name: f"max_by({name}, commit)" for name in columns if name not in self.key
        }
        return project(aggregate(versioned_df, self.key, **agg_exprs), *columns)


def build_date_predicate(df: DataFrame) -> str:
    """Build a predicate that can be pushed down and matches at least the dates in ``df``.

    It has one range per month. If that gives too many ranges, dates are grouped into coarser
    periods by dropping more trailing digits.
    """
    dates_df = project(
        df.filter(f"{_DATE_COLUMN} is not null"),
        _DATE_COLUMN,
        text=f"string({_DATE_COLUMN})",
    )
    bound_exprs = {
        "low": f"string(min({_DATE_COLUMN}))",
        "high": f"string(max({_DATE_COLUMN}))",
    }
    for dropped_digits in count(2):
        periods_df = assign(
            dates_df, period=f"left(text, length(text) - {dropped_digits})"
        )
        date_ranges = aggregate(periods_df, ["period"], **bound_exprs).take(
            _MAX_DATE_RANGES + 1
        )
        if len(date_ranges) <= _MAX_DATE_RANGES:
            break
    predicates = (
        f"({_DATE_COLUMN} >= {literal(low)} and {_DATE_COLUMN} <= {literal(high)})"
        for _, low, high in date_ranges
    )
    return " or ".join(["false", *predicates])
