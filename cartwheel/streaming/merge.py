"""Load a topic of several partitions in one order, whatever lags and wherever batches are cut.

Spark's stream sources fill a batch from all partitions alike. A product's first message, and the
order of the facts, would then depend on which partition happens to be ahead. Here a message's
arrival is the latest broker time in its partition so far, which never falls, and the topic's order
is by arrival, partition and offset. A message is taken only once no partition can still deliver one
that comes before it. Those that must wait simply stay in the topic, so there is no state but the
positions.
"""

import threading
import uuid
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.times import to_epoch_micros
from cartwheel.operators.numbering import number_rows
from cartwheel.operators.ordered import SLICE_COLUMN
from cartwheel.operators.shaping import get_min_rows_per_task
from cartwheel.plans.loader import LoadReport
from cartwheel.plans.messages import load_slices
from cartwheel.schemas import BIGINT, columns
from cartwheel.session import checkpoint_as_table
from cartwheel.sources.files import Location
from cartwheel.sources.locks import WriterLock
from cartwheel.sources.star import Star
from cartwheel.sources.tables import LoadTable, create_small_df
from cartwheel.sources.topic import Topic

TOPIC_MERGE_ORDER = ("arrival", "msg_partition", "msg_offset")

# Sentinels for the arrival time of a partition with no messages yet, and for a null timestamp.
_NOTHING, _NO_TIME = -(2**63), 1 - 2**63
_STRETCH_BITS = 16
_MAX_MESSAGES_PER_TASK = 500_000
# Plans are collected to the driver, so a backlog with more tasks is split across several plans.
_MOST_PLANNED_TASKS = 10_000


class TaskOffsetRange(NamedTuple):
    """The offset range of one topic partition assigned to one task of a batch."""

    batch: int
    task: int
    msg_partition: int
    first_offset: int
    last_offset: int
    first_arrival: int
    last_arrival: int
    messages: int


_TASK_OFFSET_RANGE_SCHEMA = columns(**dict.fromkeys(TaskOffsetRange._fields, BIGINT))


class _BatchPlan(NamedTuple):
    """Offset ranges of planned batches, preceded by a zero-message entry per starting position."""

    name: str
    shares: Sequence[TaskOffsetRange]

    def positions(self) -> dict[int, TaskOffsetRange]:
        return {task_range.msg_partition: task_range for task_range in self.shares}

    def last_batch(self) -> int:
        return max((task_range.batch for task_range in self.shares), default=0)


class OrderedLoad:
    """Streams topic partitions into a star schema in batches of up to ``batch_limit`` messages.

    Offset ranges are written to ``checkpoint`` before they are loaded, and each batch has its own
    load ID. After an interruption, the same ranges are retried under the same IDs, so no messages
    are lost or duplicated. An idle partition blocks progress on the others.
    """

    def __init__(
        self,
        topic: Topic,
        partitions: Iterable[int],
        star: Star,
        batch_limit: int,
        checkpoint: str,
    ):
        self._topic = topic
        self._partitions = sorted(set(partitions))
        self._star = star
        if batch_limit < 1 or not self._partitions:
            raise ValueError("a load needs partitions and a batch limit of at least 1")
        self._limit = batch_limit
        self._plans = LoadTable(
            Location(star.spark, checkpoint), _TASK_OFFSET_RANGE_SCHEMA
        )
        if (self._plans.location / "offsets").exists():
            raise ValueError(
                f"{checkpoint} holds the position of another kind of stream"
            )

    def work_off(self, ended: bool = False) -> list[LoadReport]:
        """Load all messages that no future message can precede.

        Set ``ended`` to load the entire backlog when the topic will receive no more messages.
        """
        self._star.create()
        with WriterLock(self._plans.location / "_consumer") as lock:
            plan = self._saved_plan()
            reports, has_more = self._load(plan), True
            while has_more:
                task_ranges, has_more = self._admit(plan, ended)
                if task_ranges:
                    lock.confirm()
                    plan = self._saved(plan, task_ranges)
                    reports += self._load(plan)
        return reports

    def follow(
        self, stop_event: threading.Event, interval_seconds: float = 10.0
    ) -> None:
        """Poll the topic and load new messages until ``stop_event`` is set."""
        self.work_off()
        while not stop_event.wait(interval_seconds):
            self.work_off()

    def batches(self) -> DataFrame:
        """Return the message count of each planned batch, including invalid messages."""
        return (
            self._plans.read().groupBy("batch").agg(F.sum("messages").alias("messages"))
        )

    def _saved_plan(self) -> _BatchPlan:
        dir_name = self._plans.location.last_name("load_id=*")
        if not dir_name:
            return _BatchPlan("", [])
        plan_df = self._star.spark.read.schema(_TASK_OFFSET_RANGE_SCHEMA).parquet(
            (self._plans.location / dir_name).path
        )
        return _BatchPlan(
            dir_name.partition("=")[2],
            sorted(map(TaskOffsetRange._make, plan_df.collect())),
        )

    def _saved(
        self, before: _BatchPlan, task_ranges: list[TaskOffsetRange]
    ) -> _BatchPlan:
        start_positions = sorted(
            task_range._replace(messages=0)
            for task_range in before.positions().values()
        )
        plan = _BatchPlan(
            f"{task_ranges[0].batch:012d}-{uuid.uuid4().hex}",
            [*start_positions, *task_ranges],
        )
        plan_df = create_small_df(
            self._star.spark, plan.shares, _TASK_OFFSET_RANGE_SCHEMA
        )
        self._plans.append(plan_df.coalesce(1), plan.name)
        return plan

    def _admit(
        self, previous_plan: _BatchPlan, ended: bool
    ) -> tuple[list[TaskOffsetRange], bool]:
        """Split the backlog into batches without reading payloads.

        Returns the planned offset ranges and whether more messages may be ready to load.
        """
        spark = self._star.spark
        positions = previous_plan.positions()
        start_offsets = dict.fromkeys(self._partitions)
        start_offsets |= {
            p: task_range.last_offset + 1 for p, task_range in positions.items()
        }
        last_arrivals = {
            p: positions[p].last_arrival if p in positions else _NOTHING
            for p in start_offsets
        }
        last_arrival_map = F.create_map(
            *(F.lit(n).cast("long") for pair in last_arrivals.items() for n in pair)
        )
        timestamp = F.greatest(
            _time(), last_arrival_map[F.col("msg_partition").cast("long")]
        ).alias("time")
        backlog_df = self._topic.read_from(start_offsets).select(
            "msg_partition", "msg_offset", timestamp
        )
        backlog_df = checkpoint_as_table(backlog_df)

        last_arrivals.update(backlog_df.groupBy("msg_partition").max("time").collect())
        if unknown_partitions := last_arrivals.keys() - start_offsets.keys():
            raise ValueError(f"the topic also has the partitions {unknown_partitions}")
        ready_df = _with_arrival(backlog_df)
        if not ended:
            watermark, slowest_partition = min(
                (arrival, partition) for partition, arrival in last_arrivals.items()
            )
            wins_tiebreak = (F.col("arrival") == watermark) & (
                F.col("msg_partition") <= slowest_partition
            )
            ready_df = ready_df.filter((F.col("arrival") < watermark) | wins_tiebreak)

        rows_per_core = -(-self._limit // spark.sparkContext.defaultParallelism)
        rows_per_task = min(
            max(rows_per_core, get_min_rows_per_task(spark)),
            _MAX_MESSAGES_PER_TASK,
            self._limit,
        )
        max_rows = (
            max(_MOST_PLANNED_TASKS * rows_per_task // self._limit, 1) * self._limit
        )
        numbered_df = number_rows(
            ready_df, TOPIC_MERGE_ORDER, "place", after=-1
        ).filter(F.col("place") < max_rows)
        task_ranges_df = numbered_df.groupBy(
            F.expr(f"place DIV {self._limit}") + previous_plan.last_batch() + 1,
            F.expr(f"place % {self._limit} DIV {rows_per_task}"),
            "msg_partition",
        ).agg(
            *(
                agg_fn(c)
                for c in ("msg_offset", "arrival")
                for agg_fn in (F.min, F.max)
            ),
            F.count("*"),
        )
        task_ranges = sorted(map(TaskOffsetRange._make, task_ranges_df.collect()))
        return (
            task_ranges,
            sum(task_range.messages for task_range in task_ranges) == max_rows,
        )

    def _load(self, plan: _BatchPlan) -> list[LoadReport]:
        batches = groupby(
            (task_range for task_range in plan.shares if task_range.messages),
            lambda r: r.batch,
        )
        ranges_by_load_id = {
            f"merge-{plan.name}-{batch_id:012d}": list(task_ranges)
            for batch_id, task_ranges in batches
        }
        return [
            load_slices(self._in_order(task_ranges), self._star, load_id)
            for load_id, task_ranges in ranges_by_load_id.items()
            if not self._star.has_load(load_id)
        ]

    def _in_order(self, task_ranges: Sequence[TaskOffsetRange]) -> DataFrame:
        """Read a batch in merge order, repartitioning it by planned task in a single shuffle."""
        first_offsets = {
            task_range.msg_partition: task_range.first_offset
            for task_range in reversed(task_ranges)
        }
        last_offsets = {
            task_range.msg_partition: task_range.last_offset
            for task_range in task_ranges
        }
        offset_ranges = {
            p: range(first, last_offsets[p] + 1) for p, first in first_offsets.items()
        }
        task_ranges_df = F.broadcast(
            create_small_df(self._star.spark, task_ranges, _TASK_OFFSET_RANGE_SCHEMA)
        )
        messages = self._topic.read_ranges(offset_ranges)
        assigned_df = messages.join(task_ranges_df, "msg_partition")
        assigned_df = assigned_df.filter(
            "msg_offset >= first_offset AND msg_offset <= last_offset"
        )
        task_id = F.col("task").cast("int").alias(SLICE_COLUMN)
        assigned_df = assigned_df.select(*messages.columns, "first_arrival", task_id)
        running_window = Window.partitionBy(SLICE_COLUMN, "msg_partition").orderBy(
            "msg_offset"
        )
        return (
            assigned_df.repartitionById(task_ranges[-1].task + 1, SLICE_COLUMN)
            .withColumn(
                "arrival",
                F.greatest("first_arrival", F.max(_time()).over(running_window)),
            )
            .sortWithinPartitions(*TOPIC_MERGE_ORDER)
            .select(*messages.columns, SLICE_COLUMN)
        )


def _time() -> Column:
    return F.coalesce(to_epoch_micros(F.col("appended_at")), F.lit(_NO_TIME))


def _with_arrival(messages: DataFrame) -> DataFrame:
    """Compute each partition's running maximum of ``time``, using task-sized offset buckets."""
    bucket_keys = ["msg_partition", "stretch"]
    bucketed_df = messages.withColumn(
        "stretch", F.shiftright("msg_offset", _STRETCH_BITS)
    )
    bucket_window = Window.partitionBy("msg_partition").orderBy("stretch")
    preceding_max = F.max(F.max("time")).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = bucketed_df.groupBy(*bucket_keys).agg(
        preceding_max.alias("carried")
    )
    bucket_running_max = F.max("time").over(
        Window.partitionBy(*bucket_keys).orderBy("msg_offset")
    )
    arrival = F.greatest("carried", bucket_running_max).alias("arrival")
    return bucketed_df.join(preceding_max_df, bucket_keys).select(
        arrival, "msg_partition", "msg_offset"
    )
