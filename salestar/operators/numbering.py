"""Gap-free global numbering (1..N) without funnelling rows through one partition.

A global ``row_number()`` window with no partition moves every row to a single
task.  Both operators here split the ordered rows into ordered buckets, count
each bucket, turn the counts into offsets (a table of at most a few thousand
rows, safe to broadcast) and number rows inside their bucket.

* :func:`number_by_hash` buckets by a prefix of a hex hash key.  Hashes are
  uniform, so buckets balance themselves and no sampling pass is needed.
* :func:`number_by_order` range-partitions on any total order, freezes the
  partitioning with a reliable checkpoint, and numbers rows by position.  The
  order should end with a unique column; rows tied on the whole order are
  interchangeable and take consecutive numbers in some order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.session import checkpoint_root

_BUCKET = "__bucket"
_OFFSET = "__offset"
_COUNT = "__count"
_POSITION = "__position"
_TIE = "__tie"


def _offsets(counts: DataFrame) -> DataFrame:
    """Exclusive running total of bucket sizes; ``counts`` holds one row per bucket."""
    running = F.sum(_COUNT).over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(_BUCKET, (running - F.col(_COUNT)).alias(_OFFSET))


def as_number(number: Column, kind: str) -> Column:
    """``number`` cast to ``kind``; the job fails with a clear message where an ``int`` cannot hold it."""
    if kind != "int":
        return number.cast(kind)
    too_many = F.raise_error(F.lit("more rows than an int can number; ask for bigint numbers")).cast(kind)
    return F.when(number > 2**31 - 1, too_many).otherwise(number.cast(kind))


def number_by_hash(df: DataFrame, key: str, out: str, prefix_length: int = 3, kind: str = "int", ties: Sequence[str] = ()) -> DataFrame:
    """Number the distinct values of a hash key column 1..N in ascending order, one row each.

    The key is lowercase hex text or a binary digest.  Its first
    ``prefix_length`` characters (hex: ``16 ** prefix_length`` buckets) or bytes
    (binary: ``256 ** prefix_length`` buckets) choose the bucket, which bounds
    the broadcast offset table whatever the data size.  Of rows that share a key,
    the smallest by the ``ties`` columns stays (NULL lowest).  ``df`` is read twice,
    the first time for its key only, so it should be a stored table.
    """
    bucketed = df.withColumn(_BUCKET, F.substring(F.col(key), 1, prefix_length))
    counts = bucketed.groupBy(_BUCKET).agg(F.count_distinct(key).alias(_COUNT))
    bucket = Window.partitionBy(_BUCKET)
    # Both windows share one sort: the order by key is a part of the order by key and ties.
    marked = bucketed.withColumn(_TIE, F.lag(key).over(bucket.orderBy(key, *ties))).withColumn(_POSITION, F.dense_rank().over(bucket.orderBy(key)))
    first = marked.where(F.col(_TIE).isNull() | (F.col(_TIE) != F.col(key)))
    return (
        first.join(F.broadcast(_offsets(counts)), _BUCKET)
        .withColumn(out, as_number(F.col(_OFFSET) + F.col(_POSITION), kind))
        .drop(_BUCKET, _OFFSET, _TIE, _POSITION)
    )


def number_by_order(df: DataFrame, order: Sequence[Column], out: str, kind: str = "int") -> DataFrame:
    """Number rows 1..N along ``order`` (sort expressions, e.g. ``F.col('x').desc_nulls_last()``).

    The rows are range-partitioned and sorted on ``order`` and written once to the
    session's shared checkpoint folder; after that, partition index and position
    are stable across re-evaluation and executor loss.  Each partition's size
    becomes an offset, and a row's number is its offset plus its position.

    ``order`` must give the same values whenever ``df`` is computed again.  Rows that
    tie on all of it meet in one task, so where many may, it should end with a column
    that splits them, such as a number stored with each record.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    frozen = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = frozen.select(
        "*",
        F.spark_partition_id().alias(_BUCKET),
        F.monotonically_increasing_id().alias(_POSITION),
    )
    # monotonically_increasing_id is (partition index << 33) + position within the partition.
    counts = positioned.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_COUNT))
    local = F.col(_POSITION) - F.shiftleft(F.col(_BUCKET).cast("bigint"), 33)
    return (
        positioned.join(F.broadcast(_offsets(counts)), _BUCKET)
        .withColumn(out, as_number(F.col(_OFFSET) + local + 1, kind))
        .drop(_BUCKET, _OFFSET, _POSITION)
    )
