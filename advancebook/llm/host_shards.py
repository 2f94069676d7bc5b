"""Group web pages by host, splitting large hosts into shards of bounded size."""

from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from advancebook.llm.corpus import materialize_lookup_table
from advancebook.session import get_shuffle_partitions

# Per-page overhead in a task, in addition to the markup itself.
PAGE_OVERHEAD_BYTES = 256
# A shard reads from about this many input partitions, so its pages come in runs that compress well.
BUCKETS_PER_SHARD = 16

# The host, the shard index and the host's total number of shards.
SHARD_COLUMNS = ["host", "shard", "shards"]


def shard_pages(pages: DataFrame, shard_bytes: int) -> GroupedData:
    """Group rows of ``host``, ``page_id``, ``url`` and binary ``html`` into shards.

    Pages are shuffled in compressed bundles. Read them with ``get_page_metadata`` and
    ``get_page_markup``.
    """

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_bundle_pages, batches)

    sharded = _dealt(pages, shard_bytes).sortWithinPartitions("host", "shard")
    list_elements = {
        "page_id": col("page_id"),
        "url": col("url"),
        "sizes": length("html"),
    }
    # Only the types of these lists are used; the null makes their elements nullable, as in Arrow.
    list_columns = (
        array(value, lit(None)).alias(name) for name, value in list_elements.items()
    )
    return group_by_shard(
        sharded.mapInArrow(
            bundle_batches, sharded.select(*SHARD_COLUMNS, *list_columns, "html").schema
        )
    )


def group_by_shard(df: DataFrame) -> GroupedData:
    """Group rows by shard, assigning a host's shards to consecutive partitions to avoid skew."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = pmod(F.hash("host") + col("shard"), lit(num_partitions)).cast("int")
    partitioned = df.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.groupBy("task", "host", "shard")


def get_page_metadata(shard: pa.Table) -> pa.Table:
    """Return the ``page_id`` and ``url`` of each page in a shard."""
    return pa.table({name: pc.list_flatten(shard[name]) for name in ("page_id", "url")})


def get_page_markup(shard: pa.Table) -> list[str]:
    """Return the markup of each page in a shard, in the same order as ``get_page_metadata``."""
    markup = []
    for bundle, sizes in zip(shard["html"].to_pylist(), shard["sizes"].to_pylist()):
        payload, bounds = zstandard.decompress(bundle), accumulate(sizes, initial=0)
        markup += [
            payload[start:end].decode(errors="replace")
            for start, end in pairwise(bounds)
        ]
    return markup


def _dealt(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each page a shard by content and input partition, both stable across task retries."""
    with_partition_id = pages.withColumn("part", spark_partition_id())
    large_hosts = (
        with_partition_id.groupBy("host", "part")
        .agg(F.sum(length("html") + PAGE_OVERHEAD_BYTES).alias("size"))
        .groupBy("host")
        .agg(
            ceil(F.sum("size") / shard_bytes).alias("shards"),
            ceil(F.max("size") * BUCKETS_PER_SHARD / shard_bytes).alias("lots"),
        )
        .filter("shards > 1")
    )
    first_shard = pmod(xxhash64("part"), "shards")
    bucket = pmod(xxhash64("page_id", "url", "html"), "lots")
    return with_partition_id.join(
        materialize_lookup_table(large_hosts), "host", "left"
    ).select(
        *pages.columns,
        coalesce(pmod(first_shard + bucket, "shards"), lit(0)).alias("shard"),
        coalesce("shards", lit(1)).alias("shards"),
    )


def _bundle_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    """Compress each run of consecutive pages from the same shard into one row."""
    runs = groupby(zip(pages["host"].to_pylist(), pages["shard"].to_pylist()))
    bounds = list(accumulate((len(list(run)) for _, run in runs), initial=0))
    offsets = pa.array(bounds, pa.int32())
    html = pages["html"]
    sizes = pc.binary_length(html).cast(pa.int32())
    list_elements = {"page_id": pages["page_id"], "url": pages["url"], "sizes": sizes}
    payloads = (
        b"".join(html[start:end].to_pylist()) for start, end in pairwise(bounds)
    )
    return pa.record_batch(
        {
            **{name: pages[name].take(offsets[:-1]) for name in SHARD_COLUMNS},
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in list_elements.items()
            },
            "html": pa.array(
                map(zstandard.ZstdCompressor().compress, payloads), html.type
            ),
        }
    )
