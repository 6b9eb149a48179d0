"""Option maps for Spark's Kafka connector.

A deployment reads and writes real topics with ``format("kafka")``; every
operator in this package works on the DataFrames that connector yields.  These
helpers only build the options: the connection settings of the consumer and
producer (bootstrap servers and SASL over plaintext) and the consumer's
admission settings.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame

from tidelog.schemas import DEFAULT_BATCH_INTERVAL_MS, DEFAULT_RATE_PER_PARTITION

SECURITY_PROTOCOL = "SASL_PLAINTEXT"
# Characters a broker accepts in a topic name.
_TOPIC_NAME = re.compile(r"[A-Za-z0-9._-]{1,249}")


def kafka_read_options(
    bootstrap_servers: str,
    topics: list[str],
    partitions: int,
    start: str = "latest",
    rate_per_partition: int = DEFAULT_RATE_PER_PARTITION,
    batch_interval_ms: int = DEFAULT_BATCH_INTERVAL_MS,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    Topics are passed as a list and joined for the ``subscribe`` option.  A
    name the broker could not hold (a comma, a space) is rejected rather than
    split into several subscriptions.  The connector caps a trigger in total rather than per
    partition, so the per-partition cap becomes rate x seconds x ``partitions``,
    the number of partitions of all topics together.

    ``start`` is ``earliest``, ``latest`` or what ``starting_offsets`` returns.
    Records that expire before they are read fail the query.
    """
    bad = [t for t in topics if not _TOPIC_NAME.fullmatch(t)]
    if bad:
        raise ValueError(f"not valid topic names: {bad}")
    if start not in ("earliest", "latest") and not start.startswith("{"):
        raise ValueError("start must be 'earliest', 'latest' or a JSON document of offsets")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.security.protocol": SECURITY_PROTOCOL,
        "subscribe": ",".join(topics),
        "startingOffsets": start,
        "failOnDataLoss": "true",
    }
    if rate_per_partition and rate_per_partition > 0:
        per_batch = rate_per_partition * batch_interval_ms // 1000
        opts["maxOffsetsPerTrigger"] = str(per_batch * partitions)
    return opts


def starting_offsets(positions: DataFrame) -> str:
    """The ``startingOffsets`` document of a table (topic, partition, offset), one row per partition."""
    offsets: dict[str, dict[str, int]] = {}
    for row in positions.select("topic", "partition", "offset").orderBy("topic", "partition").collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = row["offset"]
    return json.dumps(offsets)


def kafka_write_options(bootstrap_servers: str) -> dict[str, str]:
    """Options for ``df.write.format("kafka")`` or ``writeStream``; rows carry the topic."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.security.protocol": SECURITY_PROTOCOL,
    }
