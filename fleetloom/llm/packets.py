"""Shuffle large numbers of small records, such as one hash per word, as packed arrays instead of one row each.

Records are sharded by hash, and each row (a packet) holds all records of one batch for one shard. The shard count
scales with the data, so a task holds about ``SHARD_BYTES`` at a time regardless of corpus size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetloom.llm.hashing import run_start_mask
from fleetloom.llm.tasks import limit_arrow_batch_size
from fleetloom.session import get_shuffle_partitions

SHARD_BYTES = 8 << 20
# Shards are hash-partitioned, so each partition needs several of them to avoid skew.
SHARDS_PER_PARTITION = 4


def shard_count(df: DataFrame, total_bytes: int) -> int:
    """Return the number of shards to use for ``total_bytes`` of records."""
    return max(
        SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        total_bytes // SHARD_BYTES,
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map uniformly distributed signed 64-bit keys to shard ids by their upper 32 bits, preserving order."""
    return ((keys >> 32) + (1 << 31)) * num_shards >> 32


def pack(shard_ids: np.ndarray, records: np.ndarray, kind: int = 0) -> pa.RecordBatch:
    """Serialise the records into one row per non-empty shard."""
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    records = records.take(order, axis=0)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = (np.append(starts, len(records)) * records[:1].nbytes).astype(np.int32)
    data = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(records.ravel())],
    )
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "kind": np.full(len(starts), kind, np.int8),
            "data": data,
        }
    )


def unpack(packets: pa.Table, dtype: type, kind: int = 0) -> np.ndarray:
    """Deserialise a shard's records of the given kind into a flat array."""
    data = packets["data"].filter(pc.equal(packets["kind"], kind))
    return np.frombuffer(b"".join(data.to_numpy()), dtype)


def shuffle_packets(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    reduce_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Pack each batch with ``map_fn``, then reduce each shard's packets to rows of ``schema`` with ``reduce_fn``.

    Rows are sorted by their first column within each partition, so that a task retried after executor loss forms the
    same batches and emits the same packets.
    """
    limit_arrow_batch_size(df.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (packets for batch in batches for packets in map_fn(batch))

    packets = df.sortWithinPartitions(df.columns[0]).mapInArrow(
        map_batches, "shard long, kind byte, data binary"
    )
    return packets.groupBy("shard").applyInArrow(reduce_fn, schema)


def find_key_collisions(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    keys: Sequence[str],
    values: Sequence[str],
    expected: int,
) -> DataFrame:
    """Return the records whose key also occurs with different values. The result may contain duplicates.

    ``extract_records`` returns a batch's records as a matrix of longs: the ``keys`` columns, which must be hashes,
    followed by the ``values`` columns. ``expected`` is the approximate total record count. Each batch sends a key to
    its shard only once. Records that already collide within the batch go to a salted shard, which spreads a hot key
    across all shards.
    """
    columns = [*keys, *values]
    num_shards = shard_count(df, expected * 8 * len(columns))

    def map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        records, is_first, collides = _sort_and_flag_by_key(
            extract_records(batch), len(keys)
        )
        shard_ids = assign_shards(records[:, 0], num_shards)
        salt = int(np.bitwise_xor.reduce(records, axis=None)) % num_shards
        yield pack(shard_ids[is_first], records.compress(is_first, axis=0))
        yield pack(
            (shard_ids[collides] + salt) % num_shards,
            records.compress(collides, axis=0),
        )

    def reduce_shard(packets: pa.Table) -> pa.Table:
        records, _, collides = _sort_and_flag_by_key(
            unpack(packets, np.int64).reshape(-1, len(columns)), len(keys)
        )
        return pa.table(
            dict(
                zip(columns, np.ascontiguousarray(records.compress(collides, axis=0).T))
            )
        )

    return shuffle_packets(
        df, map_batch, reduce_shard, ", ".join(f"{name} long" for name in columns)
    )


def _sort_and_flag_by_key(
    records: np.ndarray, key_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records sorted by key, a mask of each key's first record, and a mask of all colliding records."""
    records = records.take(np.argsort(records[:, 0]), axis=0)
    is_first = run_start_mask(records[:, 0])
    if any(
        (run_start_mask(records[:, column]) & ~is_first).any()
        for column in range(1, key_width)
    ):
        records = records.take(np.lexsort(records[:, :key_width].T[::-1]), axis=0)
        is_first = run_start_mask(records[:, :key_width])
    group_ids = np.cumsum(is_first, dtype=np.int32)
    has_collision = np.zeros(len(records) + 1, bool)
    has_collision[group_ids[run_start_mask(records) & ~is_first]] = True
    return records, is_first, has_collision.take(group_ids)
