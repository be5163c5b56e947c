"""Parquet tables with atomic writes that can be safely retried after a failure.

Overwriting a Parquet folder deletes the old rows before the new ones exist. To avoid this, each write goes to its own
folder and becomes visible only once a numbered commit under ``_commits`` lists it. A write that is interrupted or fails
its audit is never committed and leaves the table unchanged. A write's optional label acts as an idempotency key: a
second write with the same label is skipped, so rerunning a job or replaying a micro-batch is safe.

Each table supports one writer at a time, and this module never deletes files. The storage format is encapsulated
here, so this is the module to adapt when a transactional table format is available.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squarebook.operators.lookup import (
    get_broadcast_threshold,
    prefilter_by_keys,
    anti_join_keys,
)
from squarebook.operators.ranking import latest_per_key
from squarebook.sources.folder import Folder
from squarebook.sources.layouts import FLAT, Layout

logger = logging.getLogger(__name__)

Audit = Callable[[DataFrame], None]
# Commit metadata, such as a source offset, or a function that derives it from the written rows.
Notes = Mapping[str, object] | Callable[[DataFrame], Mapping[str, object]] | None


@dataclass(frozen=True)
class Commit:
    """A committed write. ``folder`` holds its output; ``live`` maps each active folder to its size in bytes."""

    number: int
    label: str
    folder: str
    live: dict[str, int]
    schema: dict
    notes: dict


class Table:
    """A table that supports appends and full overwrites. With a declared ``schema``, it reads as empty until written.

    Writes first compact the newest folders as needed to stay within ``max_folders``. An older folder is compacted only
    once the combined size of later folders reaches its own, so small writes never trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        layout: Layout = FLAT,
        max_folders: int = 24,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.max_folders = max_folders
        self._schema = schema
        self._files = Folder(spark, self.path)
        self._last: Commit | None = None

    def last(self) -> Commit | None:
        """Return the latest commit, if any, using binary search to avoid listing the commit log."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(_commit_path(number))

        cached_number = self._last.number if self._last else 0
        step = 1
        while not is_missing(cached_number + step):
            step *= 2
        if new_commit_count := bisect_left(
            range(cached_number + 1, cached_number + step), True, key=is_missing
        ):
            self._last = self.commit(cached_number + new_commit_count)
        return self._last

    def commit(self, number: int) -> Commit:
        """Load the commit with the given number."""
        return Commit(**json.loads(self._files.read_text(_commit_path(number))))

    def commits(self, after: int = 0) -> list[Commit]:
        """Return the commits with numbers greater than ``after``, oldest first."""
        return [self.commit(number) for number in range(after + 1, self.next_number())]

    def find(self, label: str) -> Commit | None:
        """Return the commit with the given label, if any."""
        attempted_numbers = (
            {int(name.split("-")[0]) for name in self._files.names(f"labelled/{label}")}
            if label
            else ()
        )
        candidates = (
            self.commit(number)
            for number in attempted_numbers
            if number < self.next_number()
        )
        return next((commit for commit in candidates if commit.label == label), None)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.last() is not None

    def next_number(self) -> int:
        """Return the next commit number."""
        return last_commit.number + 1 if (last_commit := self.last()) else 1

    def notes(self) -> dict:
        """Return the accumulated commit metadata, with the latest value for each key."""
        return last_commit.notes if (last_commit := self.last()) else {}

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded folders, which a retention job can delete once their readers finish."""
        commits = self.commits()
        committed_folders = {folder for commit in commits for folder in commit.live}
        return [
            f"{self.path}/{folder}"
            for folder in sorted(committed_folders)
            if folder not in commits[-1].live
        ]

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. ``where`` may reference layout columns."""
        if last_commit := self.last():
            df = self._scan(list(last_commit.live), last_commit.schema, where)
            return df.select(self._schema.names) if self._schema else df
        if self._schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self.spark.createDataFrame([], self._schema).limit(0)

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by one or more commits."""
        return self._scan([commit.folder for commit in commits], commits[-1].schema)

    def append(self, df: DataFrame, label: str = "", notes: Notes = None) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._write(df, label, notes, replaces=False)

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        notes: Notes = None,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows. ``audit`` checks them and can raise to abort the commit."""
        return self._write(df, label, notes, replaces=True, audit=audit)

    def _write(
        self,
        df: DataFrame,
        label: str,
        notes: Notes,
        replaces: bool,
        audit: Audit | None = None,
    ) -> DataFrame:
        if not re.fullmatch(r"([^\W_][\w.-]*)?", label):
            raise ValueError(
                f"a label must start with a letter or digit, and may add '_', '.' and '-': {label!r}"
            )
        if existing_commit := self.find(label):
            return self.read_commits([existing_commit])

        last_commit = self.last()
        number = last_commit.number + 1 if last_commit else 1
        retained_folders = (
            self._with_room(last_commit) if last_commit and not replaces else {}
        )
        output_df = self.layout.arrange(df)
        folder = self._store(output_df, label, number)
        schema = output_df.schema.jsonValue()
        written_df = self._scan([folder], schema)
        if audit:
            audit(written_df)
        merged_notes = {
            **self.notes(),
            **(notes(written_df) if callable(notes) else notes or {}),
        }
        self._commit(
            Commit(
                number,
                label,
                folder,
                retained_folders | {folder: self._files.size(folder)},
                schema,
                merged_notes,
            )
        )
        return written_df

    def _with_room(self, last_commit: Commit) -> dict[str, int]:
        """Return the live folders and their sizes, compacting first if adding one would exceed ``max_folders``."""
        if len(last_commit.live) < self.max_folders:
            return last_commit.live
        folders = list(last_commit.live)
        sizes = list(last_commit.live.values())
        start_idx = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_df = self._merged(
            self._scan(folders[start_idx:], last_commit.schema),
            is_whole_table=start_idx == 0,
        )
        compacted_folder = self._store(
            self.layout.arrange(compacted_df, rebalance=True),
            "",
            last_commit.number + 1,
        )
        return dict(zip(folders[:start_idx], sizes)) | {
            compacted_folder: self._files.size(compacted_folder)
        }

    def _merged(self, df: DataFrame, is_whole_table: bool) -> DataFrame:
        return df

    def _store(self, df: DataFrame, label: str, number: int) -> str:
        # The random suffix prevents a retry from colliding with partial output from an interrupted write.
        name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        folder = f"labelled/{label}/{name}" if label else name
        df.write.parquet(f"{self.path}/{folder}", partitionBy=self.layout.partition)
        return folder

    def _scan(
        self, folders: Sequence[str], schema: dict, where: Column | None = None
    ) -> DataFrame:
        # ignoreInvalidPartitionPaths allows reading several partitioned folders in one scan.
        reader = self.spark.read.schema(StructType.fromJson(schema)).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return (df if where is None else df.filter(where)).drop(*self.layout.columns)

    def _commit(self, commit: Commit) -> None:
        if not self._files.create_text(
            _commit_path(commit.number), json.dumps(asdict(commit))
        ):
            raise RuntimeError(
                f"another job wrote to {self.path} in the meantime; run this one again"
            )
        logger.info("committed %s/%s", self.path, commit.folder)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null ``key``, updated by upserts.

    An upsert writes only the changed rows, and reads merge them with the base data. Columns whose names start with
    an underscore are change metadata: they are stored with the upsert but omitted from reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        layout: Layout | None = None,
        max_folders: int = 24,
    ):
        super().__init__(
            spark, path, layout=layout or Layout(order=key), max_folders=max_folders
        )
        self.key = list(key)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current row for each key. Base rows are shuffled only if they may have changed."""
        last_commit = self.last()
        if last_commit is None or len(last_commit.live) == 1:
            return _drop_tombstones_and_metadata(super().read(where))
        base_folder, *change_folders = last_commit.live
        base_df = _drop_tombstones_and_metadata(
            self._scan([base_folder], last_commit.schema, where)
        )
        changes_df = self._scan(change_folders, last_commit.schema)
        latest_df = self._scan(change_folders, last_commit.schema, where)
        if len(change_folders) > 1:
            latest_revisions = changes_df.groupBy(self.key).agg(
                F.max("_revision").alias("_revision")
            )
            latest_df = latest_df.join(
                latest_revisions, [*self.key, "_revision"], "left_semi"
            )
        if sum(
            last_commit.live[folder] for folder in change_folders
        ) > get_broadcast_threshold(self.spark):
            unchanged_df = anti_join_keys(base_df, changes_df.select(self.key))
        else:
            unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
                base_df.columns
            )
        return unchanged_df.unionByName(_drop_tombstones_and_metadata(latest_df))

    def read_for(self, wanted: DataFrame) -> DataFrame:
        """Read the current rows matching the leading key columns in ``wanted``, possibly with a few false positives.

        Use this when joining a batch of changes to the table. Predicate pushdown skips data outside the batch's key
        range, and the rest is prefiltered by key before the shuffle. ``wanted`` is read twice, so it should be cached.
        """
        leading_key = F.col(self.key[0])
        in_range = leading_key.between(
            *wanted.agg(F.min(leading_key), F.max(leading_key)).first()
        )
        return _drop_tombstones_and_metadata(
            latest_per_key(
                prefilter_by_keys(super().read(in_range), wanted),
                self.key,
                ["_revision"],
            )
        )

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        notes: Notes = None,
        delete_if: Column | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``delete_if`` delete their key.

        Returns the written rows, including tombstones.
        """
        return self.append(self._stamped(df, delete_if), label, notes).select(
            df.columns
        )

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        notes: Notes = None,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which must have at most one row per key, and return the written rows."""
        return (
            super().replace(self._stamped(df), label, notes, audit).select(df.columns)
        )

    def _stamped(self, df: DataFrame, delete_if: Column | None = None) -> DataFrame:
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        return df.withColumns(
            {"_revision": F.lit(self.next_number()), "_deleted": is_deleted}
        )

    def _merged(self, df: DataFrame, is_whole_table: bool) -> DataFrame:
        latest_df = latest_per_key(
            df.select(
                *_drop_tombstones_and_metadata(df).columns, "_revision", "_deleted"
            ),
            self.key,
            ["_revision"],
        )
        return latest_df.filter("NOT _deleted") if is_whole_table else latest_df


def _commit_path(number: int) -> str:
    return f"_commits/{number:08d}.json"


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter("NOT _deleted").drop(
        *(name for name in df.columns if name.startswith("_"))
    )
