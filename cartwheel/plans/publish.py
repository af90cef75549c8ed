"""Publish events to a topic for replay or downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.skew import lookup
from cartwheel.plans.messages import encode
from cartwheel.schemas import EVENT_FIELDS
from cartwheel.sources.topic import Topic


def facts_to_events(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Reconstruct nine-field events by joining facts to their product's category and brand."""
    attributes = products.select("product_id", "category_id", "category_code", "brand")
    return lookup(facts, attributes, ["product_id"]).select("evento_id", *EVENT_FIELDS)


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish typed events as unkeyed UTF-8 JSON messages."""
    topic.publish(encode(events))


def publish_stream(
    events: DataFrame, topic: Topic, checkpoint_dir: str, **trigger
) -> StreamingQuery:
    """Publish a stream of typed events with at-least-once delivery."""
    writer = events.writeStream.foreachBatch(
        lambda batch, _: publish_events(batch, topic)
    )
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger) if trigger else writer).start()
