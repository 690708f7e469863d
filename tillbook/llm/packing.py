"""Pack documents into training sequences of equal capacity and similar attention cost.

Attention cost is quadratic in document length, so sequences with the same token count can differ
widely in step time. Pieces are therefore assigned, longest first, to the lowest-cost sequence with
enough remaining capacity.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from tillbook.llm.corpus import hash_bucket, get_bucket_count, read_table
from tillbook.llm.tokens import BYTE_BPE, ID_DTYPE, TextEncoder, get_tokenizer_path
from tillbook.operators.joins import spread
from tillbook.session import materialize

CAPACITY = 2048
END_ID = 1
POOL_PIECES = 8192
# At 6 * d tokens, attention costs about as much as the rest of a transformer with hidden size d.
QUADRATIC_COST = 1 / (6 * 1024)


def split_into_pieces(encoded_docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split each row's serialised ``ids`` into pieces of ``capacity`` ids; the last may be shorter.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``ids``. Rows with
    null or empty ids produce no pieces.
    """
    id_bytes = ID_DTYPE.itemsize

    def split_ids(ids: Column) -> Column:
        num_tokens = (octet_length(ids) / id_bytes).cast("long")
        return transform(
            sequence(lit(0), num_tokens - 1, lit(capacity)),
            lambda start: struct(
                start.alias("start"),
                least(num_tokens - start, lit(capacity)).alias("length"),
                num_tokens.alias("doc_tokens"),
                substring(ids, start * id_bytes + 1, lit(capacity * id_bytes)).alias(
                    "ids"
                ),
            ),
        )

    # Each read of a binary column copies the whole value, so bind it to a lambda to read it once.
    pieces = transform(array("ids"), split_ids)[0]
    return encoded_docs.filter(octet_length("ids") > 0).select("doc_id", inline(pieces))


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    quadratic_cost: float = QUADRATIC_COST,
    pool_pieces: int = POOL_PIECES,
    open_all: bool = False,
) -> DataFrame:
    """Add each piece's ``sequence_id``, ``offset`` in that sequence and ``cost`` as new columns.

    A piece costs ``length + quadratic_cost * length ** 2``. Pieces are hash-partitioned into pools
    of about ``pool_pieces``, which are packed in parallel; ties are broken by ascending ``doc_id``
    and ``start``. Duplicate rows are each packed. Sequence ids are interleaved across pools, so a
    few of the highest are unused. Input columns with any of the three new names are replaced.

    By default, a new sequence is opened only when a piece fits nowhere else, which pads least.
    With ``open_all``, each pool starts with the minimum number of sequences it needs, which
    balances costs better at the expense of 1-2% padding.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset", "cost"))
    num_pieces = pieces.count()
    num_pools = get_bucket_count(num_pieces, pool_pieces)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        records = pool["piece"].combine_chunks()
        records = records.take(
            pc.sort_indices(pa.Table.from_struct_array(records), sort_keys)
        )
        lengths = records.field("length").to_numpy()
        costs = lengths + quadratic_cost * lengths.astype(float) ** 2
        local_ids, offsets = _pack_balanced(
            lengths.tolist(), costs.tolist(), capacity, open_all
        )
        sequence_ids = local_ids * num_pools + key[0].as_py()
        return pa.table(
            [records, sequence_ids, offsets, costs], names=output_schema.names
        )

    output_schema = StructType().add("piece", pieces.schema)
    output_schema.add("sequence_id", "long").add("offset", "long").add("cost", "double")
    pool_id = hash_bucket(num_pieces, pool_pieces, "doc_id", "start", "length")
    return (
        spread(pieces.select(pool_id.alias("pool"), struct("*").alias("piece")), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
        .select("piece.*", "sequence_id", "offset", "cost")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate serialised ``ids`` per ``sequence_id`` and pad them to ``capacity`` for training.

    ``lengths`` holds the piece lengths for the attention mask, and ``cost`` is their total cost.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    padding = lit(np.full(capacity, pad_id, ID_DTYPE).tobytes())
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            substring(concat(ids, padding), 1, capacity * ID_DTYPE.itemsize).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
            "cost",
        )
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence assignment, with a CRC-32 in place of its ids.

    Every document ends with ``END_ID``, so null or empty text produces a single-token piece.
    """
    encoder = TextEncoder(get_tokenizer_path(BYTE_BPE, tokenizer_dir), END_ID)
    pieces = split_into_pieces(encoder.encode(docs))
    return assign_pieces_to_sequences(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Run :func:`build_packing_plan` on the documents table."""
    return build_packing_plan(read_table(spark, location, "documents"))


def _pack_balanced(
    lengths: list[int], costs: list[float], capacity: int, open_all: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset. Pieces must be sorted by descending length."""
    if lengths[0] > capacity:
        raise ValueError(
            f"a piece of {lengths[0]} ids does not fit a sequence of {capacity}"
        )
    num_sequences = get_bucket_count(sum(lengths), capacity) if open_all else 0
    cost_heap = [(0.0, sequence_id, 0) for sequence_id in range(num_sequences)]
    # Min-heap by used capacity. A sequence moves to cost_heap once the current piece fits in it.
    fill_heap: list[tuple[int, int, float]] = []
    assignments = []
    for length, cost in zip(lengths, costs):
        while fill_heap and fill_heap[0][0] + length <= capacity:
            used_tokens, sequence_id, total_cost = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (total_cost, sequence_id, used_tokens))
        if not cost_heap:
            cost_heap.append((0.0, num_sequences, 0))
            num_sequences += 1
        total_cost, sequence_id, used_tokens = heapq.heappop(cost_heap)
        assignments.append((sequence_id, used_tokens))
        heapq.heappush(
            fill_heap, (used_tokens + length, sequence_id, total_cost + cost)
        )
    return tuple(np.array(assignments, np.int64).T)
