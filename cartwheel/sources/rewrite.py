"""Copy-on-write updates and deletes that rewrite only the affected partitions."""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.shaping import fits_broadcast
from cartwheel.operators.skew import lookup
from cartwheel.session import checkpoint_as_table
from cartwheel.sources.files import OwnedPath, CleanupPolicy
from cartwheel.sources.locks import WriterLock
from cartwheel.sources.tables import STAGING_DIR, LoadTable

PENDING, REPLACED = "_pending", "_replaced"
# Directory of a table's optional key index. A rewrite invalidates the index and removes it.
KEY_INDEX = "_keys"


class Rewriter(WriterLock):
    """A table write lock whose holder can replace partitions.

    Spark's built-in overwrite deletes a partition before renaming its replacement, so a crash in
    between loses data. This class first stages all new partitions in one partitioned write, then
    swaps them with the old ones. The next lock holder completes any interrupted swap. Old
    partitions stay in ``_replaced``, hidden from readers, until ``retire_leftovers`` is called.
    """

    def __init__(self, table: LoadTable):
        super().__init__(table.location)
        self._table = table

    def __enter__(self) -> "Rewriter":
        super().__enter__()
        try:
            self._exchange()
        except BaseException:
            self.__exit__()
            raise
        return self

    def delete(self, key: Column, keys_df: DataFrame) -> int:
        """Delete rows matching ``keys_df``, a single column of distinct keys, and return the count."""
        return self._change(key, keys_df, lambda df: df.filter(F.col("_new").isNull()))

    def update(self, key: Column, changes_df: DataFrame) -> int:
        """Update rows whose key is in the first column of ``changes_df`` and return the count.

        Keys in ``changes_df`` must be unique. Its other columns overwrite those of the same name.
        """
        is_matched = F.col("_new").isNotNull()
        assignments = {
            name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
            for name in changes_df.columns[1:]
        }
        return self._change(key, changes_df, lambda df: df.withColumns(assignments))

    def replace(
        self,
        partitions: Sequence[str],
        df: DataFrame | None = None,
        dropped: Sequence[str] = (),
    ) -> None:
        """Overwrite ``partitions`` with ``df`` and remove the ``dropped`` partitions."""
        table = self._table
        staged = OwnedPath(self._table.location / STAGING_DIR)
        try:
            if df is not None:
                hashed_df = df.select(
                    F.md5(table.PART).alias("digest"), *table.schema.names
                )
                sorted_df = hashed_df.sortWithinPartitions(
                    "digest", table.schema.names[0]
                )
                writer = sorted_df.write.partitionBy("digest")
                writer.options(**table.FILE_OPTIONS).parquet(staged.location.path)
            for partition in partitions:
                partition_dir = (
                    staged.location
                    / f"digest={hashlib.md5(partition.encode()).hexdigest()}"
                )
                (partition_dir / "_SUCCESS").write_bytes()
                partition_dir.move_to(
                    staged.location / "new" / table.folder(partition).name
                )
            for partition in dropped:
                (
                    staged.location / "dropped" / table.folder(partition).name
                ).write_bytes()
            self.confirm()
        except Exception:
            staged.remove()
            raise
        staged.publish(table.location / PENDING)
        self._exchange()

    def retire_leftovers(self, cleanup: CleanupPolicy) -> None:
        """Clean up replaced partitions and incomplete writes. Must not run during a load."""
        for hidden_dir in (
            self._table.location / REPLACED,
            self._table.location / STAGING_DIR,
        ):
            for name in hidden_dir.names():
                cleanup(hidden_dir / name)

    def _change(
        self,
        key: Column,
        changes_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Rewrite the affected partitions with ``transform`` and return the matched row count.

        Finding them scans only the key column and collects one row per affected partition.
        """
        partition_col = self._table.PART
        keyed_df = changes_df.select(
            F.col(changes_df.columns[0]).alias("_key"), F.struct("*").alias("_new")
        )
        changes_df = checkpoint_as_table(keyed_df)
        target_df = self._table.read_with_loads()
        target_df = target_df.withColumn("_key", key)
        key_counts_df = (
            target_df.groupBy(partition_col, "_key")
            .count()
            .join(changes_df, "_key", "left_semi")
        )
        match_counts = dict(key_counts_df.groupBy(partition_col).sum("count").collect())
        if match_counts:
            rewritten_df = transform(
                lookup(
                    target_df.filter(F.col(partition_col).isin(list(match_counts))),
                    changes_df,
                    ["_key"],
                )
            )
            # Rebalance after a shuffle by key, or every task would write a file to every partition.
            output_df = (
                rewritten_df
                if fits_broadcast(changes_df)
                else rewritten_df.hint("rebalance", partition_col)
            )
            self.replace(list(match_counts), output_df)
        return sum(match_counts.values())

    def _exchange(self) -> None:
        table_dir = self._table.location
        pending_dir = table_dir / PENDING
        if not pending_dir.exists():
            return
        new_partitions = set((pending_dir / "new").names())
        for name in [
            KEY_INDEX,
            *(pending_dir / "dropped").names(),
            *sorted(new_partitions),
        ]:
            if (table_dir / name).exists():
                (table_dir / name).move_to(pending_dir / "old" / name)
            if name in new_partitions:
                (pending_dir / "new" / name).move_to(table_dir / name)
        pending_dir.move_to(table_dir / REPLACED / uuid.uuid4().hex)


def finish_rewrite(table: LoadTable) -> None:
    """Complete any partition swap left pending by an interrupted job."""
    if (table.location / PENDING).exists():
        with Rewriter(table):
            pass
