"""A data-skipping index that identifies which folders of a large table may contain a key.

Duplicates must be detected across the full history, but scanning all stored payloads on every load would get more
expensive each day. The index stores only a hash per row, and full keys are read only from folders with a match.

Hashes are bucketed by the first year-month that appears in the key. Equal keys contain the same month, and a batch
spans few months, so a load reads only a few buckets regardless of history length. Range partitioning by hash would
not allow this pruning, since any large batch has a hash in every range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import Lookup
from haulbook.operators.rows import union_all
from haulbook.sources.warehouse import Transaction
from haulbook.tables import Table

_BYTES_PER_HASH_IN_MEMORY = 32
_YEAR_MONTH_PATTERN = r"(\d{4}-\d\d)-\d\d"
# Months are hashed into a fixed number of buckets to cap the partition count when keys contain outlier dates.
_NUM_BUCKETS = 512


@dataclass(frozen=True)
class KeyIndex:
    """A hash index on one key of a table. It may be incomplete: unindexed folders are always scanned."""

    transaction: Transaction
    table: Table
    key: list[str]

    @property
    def hashes(self) -> Table:
        columns = {"hash": "bigint", "folder": "string", "shelf": "int"}
        return Table(
            f"{self.table.name}_key_hashes",
            columns,
            partition_by=("shelf",),
            layer=self.table.layer,
        )

    @property
    def covered(self) -> set[str]:
        metadata = self.transaction.marks.get(self.hashes.name)
        return (
            set(metadata["folders"])
            if metadata and metadata["key"] == self.key
            else set()
        )

    def folders_to_search(self, df: DataFrame, row_count: int) -> list[str]:
        """Return the folders that may contain a key from `df`, a materialized DataFrame of `row_count` rows."""
        if not self.covered:
            return self.transaction.paths(self.table)
        entries = self._entries(df)
        bucket_suffixes = tuple(
            f"/shelf={bucket}"
            for (bucket,) in entries.select("shelf").distinct().collect()
        )
        bucket_paths = [
            path
            for path in self.transaction.paths(self.hashes)
            if path.endswith(bucket_suffixes)
        ]
        hash_lookup = Lookup(
            entries.select("hash"), "hash", row_count * _BYTES_PER_HASH_IN_MEMORY
        )
        # Stored keys are distinct, so the join on hash is not skewed.
        matches = (
            hash_lookup.filter(self.transaction.read(self.hashes, bucket_paths))
            .select("folder")
            .distinct()
        )
        pruned_paths = self.covered - {row.folder for row in matches.collect()}
        return [
            path
            for path in self.transaction.paths(self.table)
            if path not in pruned_paths
        ]

    def update(self) -> None:
        """Index new folders and drop the entries for folders removed by a compaction or an overwrite."""
        transaction = self.transaction
        indexed_paths = self.covered
        paths = self.transaction.paths(self.table)
        stored_table = transaction.tables()[self.table.name]
        new_entries = [
            self._entries(transaction.read(stored_table, [path])).withColumn(
                "folder", F.lit(path)
            )
            for path in paths
            if path not in indexed_paths
        ]
        if not indexed_paths:
            transaction.clear(self.hashes)
        elif stale_paths := indexed_paths.difference(paths):
            transaction.replace(
                self.hashes,
                transaction.read(self.hashes).filter(
                    ~F.col("folder").isin(stale_paths)
                ),
            )
        if new_entries:
            transaction.append(self.hashes, union_all(new_entries))
        transaction.marks[self.hashes.name] = {"key": self.key, "folders": paths}

    def _entries(self, df: DataFrame) -> DataFrame:
        """Compute each row's key `hash` and bucket (the `shelf` column). Keys without a date share one bucket."""
        key_text = F.concat_ws(" ", *(F.col(name).cast("string") for name in self.key))
        bucket = F.pmod(
            F.hash(F.regexp_extract(key_text, _YEAR_MONTH_PATTERN, 1)),
            F.lit(_NUM_BUCKETS),
        )
        return df.select(F.xxhash64(*self.key).alias("hash"), bucket.alias("shelf"))
