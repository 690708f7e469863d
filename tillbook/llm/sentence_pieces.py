"""SentencePiece encoding and decoding of whole documents, using a relational lattice.

Texts are split at boundaries that no vocabulary piece can span, which leaves the best path
unchanged. Each distinct word of the corpus is segmented once (:mod:`tillbook.llm.piece_lattice`).
Documents are shuffled in compressed blocks, and words are deduplicated within each block, so a
common word produces one row per block rather than one per occurrence.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    col,
    collect_list,
    conv,
    encode,
    explode,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from tillbook.llm.batches import (
    SLICE_BYTES,
    concat_lists,
    split_words,
    iter_batch_bounds,
)
from tillbook.llm.compression import sample_for_dictionary, train_compression_dictionary
from tillbook.llm.corpus import hash_bucket, get_bucket_count, read_table, text_or_empty
from tillbook.llm.piece_lattice import MAX_WORD_LENGTH, segment_words
from tillbook.llm.tokens import get_tokenizer_path
from tillbook.operators.joins import get_shuffle_partitions, spread, union_all

PIECE_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 32 << 20

_SPACE_MARK = "\u2581"
_UNKNOWN_PENALTY = 10.0
# A word is segmented once per this many blocks, which bounds its collected list of block ids.
_BLOCKS_PER_REQUEST = 1024
# Lattice edges are hundreds of times larger than their words, so keep these tasks small.
_BYTES_PER_LATTICE_TASK = 4 << 20
# Per-row overhead, so that rows with empty text still count towards the block size.
_ROW_BYTES = 64


class PieceModel:
    """A SentencePiece vocabulary. The model file is read only where the instance is constructed.

    Unigram scores are log probabilities, and BPE scores are integer merge ranks. ``pieces`` holds
    the lattice costs for either model type.
    """

    def __init__(self, path: str):
        self._proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._proto)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        texts = [model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in ids]
        costs = -np.array([model.get_score(i) for i in ids])
        if (costs == costs.round()).all():
            ranks = dict(zip(texts, np.unique(costs, return_inverse=True)[1].tolist()))
            costs = pa.array(
                [_get_bpe_merges(text, ranks) for text in texts], pa.list_(pa.int32())
            )
            self.unknown_cost = []
        else:
            self.unknown_cost = float(costs.max()) + _UNKNOWN_PENALTY
        pieces = pa.table(
            {"piece": texts, "id": pa.array(ids, pa.int32()), "cost": costs}
        )
        self.pieces = pieces.drop_null()

        self.unknown_id = model.unk_id()
        self._first_byte_id = model.piece_to_id("<0x00>")
        self._has_bytes = model.is_byte(self._first_byte_id)
        self.adds_space = model.normalize("a").startswith(_SPACE_MARK)
        surfaces = {i: text.encode() for i, text in zip(ids, texts)}
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for surface in map(list, surfaces.values()):
            self._can_cut[surface[:-1], surface[1:]] = False
        surfaces[self.unknown_id] = model.decode([self.unknown_id]).encode()
        if self._has_bytes:
            surfaces |= {
                self._first_byte_id + byte: bytes([byte]) for byte in range(256)
            }
        self.surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model))], pa.binary()
        )

    def normalised(self, texts: pa.Array) -> Iterator[str]:
        """Apply the model's normalisation rules to each text, leaving spaces unescaped."""
        model = SentencePieceProcessor(model_proto=self._proto)
        return (
            model.normalize(text.as_py()).replace(_SPACE_MARK, " ") for text in texts
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts into words, returning the words and each text's word offsets."""
        return split_words(texts, self._can_cut, MAX_WORD_LENGTH)

    def spell_out(self, character: Column) -> Column:
        """Encode an out-of-vocabulary character with byte fallback, or else as the unknown id."""
        if not self._has_bytes:
            return array(lit(self.unknown_id))
        hex_bytes = (substring(F.hex(character), 2 * i + 1, 2) for i in range(4))
        ids = (
            conv(byte, 16, 10).cast("int") + self._first_byte_id for byte in hex_bytes
        )
        return F.slice(array(*ids), 1, octet_length(character))

    def spelled(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into a word."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self.surfaces.take(ids.values))
        return pc.binary_join(pieces, b"").cast(pa.large_string())


def encode_pieces(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with piece ``ids`` in every row, overwriting any existing ``ids`` column.

    The ids match SentencePiece's output, and null or empty text has no ids. A span longer than
    ``MAX_WORD_LENGTH`` bytes with no safe boundary is split anyway: its ids still decode exactly,
    but may differ from SentencePiece's.
    """
    num_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + lit(_ROW_BYTES))).first()[0] or 0
    )
    sample = model.normalised(sample_for_dictionary(docs).toArrow()["text"])
    dictionary = train_compression_dictionary([text.encode() for text in sample])

    @arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary)
        ).compress
        return pa.array(
            (compress(text.encode()) for text in model.normalised(texts)), pa.binary()
        )

    def get_distinct_words(key: tuple, block: pa.Table) -> pa.Table:
        chunks = [
            words.unique()
            for _, words, _ in _iter_word_batches(block, dictionary, model)
        ]
        words = pa.chunked_array(chunks).unique().cast(pa.string())
        return pa.table({"block": pa.repeat(key[0], len(words)), "word": words})

    def encode_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        is_document = pc.field("text").is_valid()
        block = table.filter(is_document)
        lexicon = table.select(["word", "ids"]).drop_null()
        ids = lexicon["ids"].combine_chunks()
        stored_words = lexicon["word"].cast(pa.large_string())
        lookup_keys = pc.if_else(
            pc.equal(stored_words, ""), model.spelled(ids), stored_words
        )
        for rows, words, offsets in _iter_word_batches(block, dictionary, model):
            indices = pc.index_in(words, lookup_keys)
            if indices.null_count:
                raise ValueError("the documents changed while they were being encoded")
            doc_piece_ids = concat_lists(ids.take(indices), offsets)
            yield pa.record_batch(
                {"row": rows["row"].combine_chunks(), "ids": doc_piece_ids}
            )

    blocks = docs.select(
        hash_bucket(num_bytes, block_bytes, "doc_id", "text")
        .cast("int")
        .alias("block"),
        struct("*").dropFields("text", "ids").alias("row"),
        compress_texts(text_or_empty()).alias("text"),
    ).transform(spread, "block")
    output_schema = StructType([blocks.schema["row"]]).add(
        "ids", ArrayType(IntegerType())
    )
    requests = blocks.groupBy("block").applyInArrow(
        get_distinct_words, "block int, word string"
    )
    lexicon = _segment_requests(
        requests, model, get_bucket_count(num_bytes, _BYTES_PER_LATTICE_TASK)
    )
    return (
        union_all([blocks, spread(lexicon, "block")])
        .groupBy("block")
        .applyInArrow(encode_block, output_schema)
        .select("row.*", "ids")
    )


def decode_pieces(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``; a null array decodes to null.

    Null elements and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as
    U+FFFD. As in SentencePiece itself, a U+2581 in the original text decodes as a space.
    """
    # A piece may be part of a character, so pieces are joined as one Latin-1 character per byte.
    surfaces = [surface.decode("latin-1") for surface in model.surfaces.to_pylist()]
    vocabulary = split(lit(_SPACE_MARK.join(surfaces)), _SPACE_MARK)
    pieces = transform("ids", lambda piece_id: get(vocabulary, piece_id))
    text_bytes = encode(
        array_join(pieces, "", surfaces[model.unknown_id]), "ISO-8859-1"
    )
    text = make_valid_utf8(text_bytes.cast("string"))
    if model.adds_space:
        text = regexp_replace(text, r"\A ", "")
    return encoded_docs.withColumn("text", text)


def piece_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece ids, decoded text digest, and whether the text round-trips."""
    model = PieceModel(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_table(spark, location, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", xxhash64(text_or_empty()).alias("text_hash")
    )
    return decode_pieces(encode_pieces(hashed_docs, model), model).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_pieces"),
        sha2("text", 256).alias("decoded_sha256"),
        (xxhash64("text") == col("text_hash")).alias("round_trip"),
    )


def _get_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the encoded merges that build a piece from its characters, or None if BPE cannot."""
    bounds, merges = list(range(len(piece) + 1)), []
    while len(bounds) > 2:
        pairs = (
            (piece[start:end], mid)
            for start, mid, end in zip(bounds, bounds[1:], bounds[2:])
        )
        candidates = [(ranks[pair], mid) for pair, mid in pairs if pair in ranks]
        if not candidates:
            return None
        rank, mid = min(candidates)
        bounds.remove(mid)
        merges.append(rank * MAX_WORD_LENGTH + mid)
    # Take a running maximum: even a higher-priority merge must follow the merges it depends on.
    return list(accumulate(merges, max))


def _segment_requests(
    requests: DataFrame, model: PieceModel, min_partitions: int
) -> DataFrame:
    """Return ``ids`` for each ``block`` and ``word``, blanking the word if its ids decode to it."""
    words = (
        requests.withColumn("batch", (col("block") / _BLOCKS_PER_REQUEST).cast("int"))
        .repartition(
            max(min_partitions, get_shuffle_partitions(requests)), "word", "batch"
        )
        .groupBy("word", "batch")
        .agg(collect_list("block").alias("blocks"))
    )
    pieces = requests.sparkSession.createDataFrame(model.pieces)
    segmented_words = segment_words(words, pieces, model.spell_out, model.unknown_cost)
    word = when(array_contains("ids", model.unknown_id), col("word")).otherwise("")
    return segmented_words.select(
        explode("blocks").alias("block"), word.alias("word"), "ids"
    )


def _iter_word_batches(
    block: pa.Table, dictionary: bytes, model: PieceModel
) -> Iterator[tuple[pa.Table, pa.Array, np.ndarray]]:
    """Yield a block's rows, words and word offsets in batches of a few megabytes of text."""
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    sizes = [zstandard.frame_content_size(frame.as_buffer()) for frame in block["text"]]
    for start, end in iter_batch_bounds(np.array(sizes, np.int64), SLICE_BYTES):
        rows = block[start:end]
        yield rows, *model.words(
            pa.array(map(decompress, rows["text"].to_pylist()), pa.string())
        )
