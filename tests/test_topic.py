"""Topics read from saved tables of any layout."""

from __future__ import annotations

import pytest
from tidewater.sources.topic import Topic, read_topic, read_topic_stream


@pytest.mark.parametrize("parts", [1, 3])
def test_a_saved_table_streams_whole(spark, tables, tmp_path, parts):
    table = spark.read.parquet(f"{tables}/listing_feed.parquet")
    location = f"{tables}/listing_feed.parquet"
    if parts > 1:
        location = f"{tmp_path}/listing_feed.parquet"
        table.repartition(parts).write.parquet(location)
    topic = Topic("crawl.price.listing", location)
    query = read_topic_stream(spark, topic).writeStream.format("memory").queryName(f"whole_{parts}").option(
        "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"whole_{parts}").count() == read_topic(spark, topic).count() == table.count()
