import pytest

from cartwheel.llm import batches, relay


@pytest.fixture
def small_segments(spark, monkeypatch):
    """Reduce the batch size so that even a small corpus is split into dozens of segments."""
    batches.limit_arrow_batches(spark)
    monkeypatch.setattr(batches, "BATCH_BYTES", 2**12)


@pytest.fixture
def relayed(small_segments, monkeypatch):
    """Lower the fan-out to force one intermediate shuffle hop to the buckets and two on return."""
    monkeypatch.setattr(relay, "FAN_OUT", 4)
