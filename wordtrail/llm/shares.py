"""Helpers for splitting work into size-bounded partitions and shuffling payloads between them."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wordtrail.llm.kernels import parcels

PARCEL_SCHEMA = from_arrow_schema(parcels.SHUFFLE_PAYLOAD_SCHEMA)
MAX_OWN_TASKS = 2000


def compute_partition_count(
    df: DataFrame, row_size: Column, partition_size: int
) -> int:
    """Return a partition count, at least one, that fits the total ``row_size`` of all rows."""
    return (df.agg(F.sum(row_size)).first()[0] or 0) // partition_size + 1


def shuffle_by_address(df: DataFrame, route: parcels.ShuffleRouter) -> DataFrame:
    """Repartition by ``address``, assigning addresses round-robin to balance them across partitions.

    Up to ``MAX_OWN_TASKS`` addresses get a partition each. Beyond that they share partitions unless
    ``spark.sql.shuffle.partitions`` allows more, because shuffle overhead grows with task count.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        min(route.addresses, max(shuffle_partitions, MAX_OWN_TASKS)), "address"
    )


def group_by_address(df: DataFrame, route: parcels.ShuffleRouter) -> GroupedData:
    """Shuffle and group rows by ``address``. Each task processes one group at a time."""
    return shuffle_by_address(df, route).groupBy("address")


def shuffle_to_destinations(
    payloads: DataFrame, route: parcels.ShuffleRouter
) -> GroupedData:
    """Shuffle payloads through every hop of a route and group them by destination."""
    for hop in range(1, len(route.widths)):
        payloads = _forward_hop(group_by_address(payloads, route), route, hop)
    return group_by_address(payloads, route)


def _forward_hop(
    grouped_payloads: GroupedData, route: parcels.ShuffleRouter, hop: int
) -> DataFrame:
    def forward_group(group: pa.Table) -> pa.Table:
        rows = route.receive(group["parcel"])
        return pa.table(route.send(group["address"][0].as_py(), rows, hop))

    return grouped_payloads.applyInArrow(forward_group, PARCEL_SCHEMA)
