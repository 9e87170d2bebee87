"""SentencePiece encoding and decoding, with a lookup table of pre-tokenized chunks.

A *chunk* is a run of spaces (marked as U+2581 by the model) plus the following word. If no piece
spans a word and the next marker, a text's token ids are the concatenation of its chunks' ids. Spark
therefore counts the corpus's distinct chunks and tokenizes each recurring one once. That table is
broadcast and joined back by position, so texts are never shuffled. Chunks missing from the table
are tokenized once per batch slice that contains them, with the same result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, floor, length, log2
from sentencepiece import SentencePieceProcessor

from gaugeline.llm.batches import (
    slices,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)
from gaugeline.llm.words import TokenizedTexts, split_at_offsets, utf8_bytes
from gaugeline.workspace import stage, temporary_stages

MARKER = "▁"
# These two limits bound the size of the broadcast table.
TABLE_CHUNKS = 2**19
TABLE_CHUNK_BYTES = 32

_SLICES_PER_COUNT = 10
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_Encoder = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, shipped to executors with the job."""

    content: bytes

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model, raising ``ValueError`` if it does not support chunk-by-chunk encoding."""
        model = cls(Path(path).read_bytes())
        processor = model.processor()
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if MARKER not in pieces or any(
            MARKER in piece.lstrip(MARKER) for piece in pieces
        ):
            raise ValueError(f"The pieces of {path} do not end at white-space markers")
        probe = " A\N{COMBINING ACUTE ACCENT}  \N{LATIN SMALL LIGATURE FI}\t\n"
        if processor.normalize(probe) != f" {probe}".replace(" ", MARKER):
            raise ValueError(
                f"{path} must add a leading marker and otherwise keep texts unchanged"
            )
        return model

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)


def _split_chunks(texts: pa.Array) -> TokenizedTexts:
    space_prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, MARKER, " "), 0, 0, " "
    )
    data, offsets = utf8_bytes(pc.if_else(pc.equal(texts, ""), texts, space_prefixed))
    is_space = data == ord(" ")
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_chunk_start[offsets] = True
    starts = np.flatnonzero(is_chunk_start[:-1])
    return split_at_offsets(data, starts, np.searchsorted(starts, offsets))


def _encode_chunks(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Tokenize each chunk. The model restores the stripped first marker, except on empty input."""
    marker_ids = [processor.piece_to_id(MARKER)]
    words = [chunk[1:].decode() for chunk in chunks.to_numpy(zero_copy_only=False)]
    return pa.array(
        [ids or marker_ids for ids in processor.encode(words, num_threads=1)],
        _TOKEN_IDS_TYPE,
    )


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text_slices = (
        batch[0][batch_slice] for batch in batches for batch_slice in slices(batch[0])
    )
    for slice_group in batched(text_slices, _SLICES_PER_COUNT):
        counts = [
            pa.table(
                {
                    "chunk": chunks.vocabulary.cast(pa.binary()),
                    "n": np.bincount(chunks.ids),
                }
            )
            for chunks in map(_split_chunks, slice_group)
        ]
        by_chunk = pa.concat_tables(counts).group_by("chunk", use_threads=False)
        yield from by_chunk.aggregate([("n", "sum")]).rename_columns(
            ["chunk", "n"]
        ).to_batches()


def build_chunk_table(
    documents: DataFrame,
    model: PieceModel,
    max_chunks: int = TABLE_CHUNKS,
    text: str = "text",
) -> DataFrame:
    """Return ``chunk`` and ``ids`` for up to ``max_chunks`` most frequent recurring chunks."""

    @arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        return (_encode_chunks(processor, chunks) for chunks in batches)

    recurring_chunks = stage(
        documents.select(sanitize_text(text))
        .mapInArrow(_count_chunks, "chunk binary, n long")
        .filter(length("chunk") <= TABLE_CHUNK_BYTES)
        .groupBy("chunk")
        .agg(floor(4 * log2(F.sum("n"))).alias("level"))
        .filter("level > 0")
    )
    # Counts are below 2 ** 63, so there are at most 252 frequency levels to collect.
    level_counts = sorted(
        recurring_chunks.groupBy("level").count().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in level_counts)
    selected_levels = [
        level
        for (level, _), total in zip(level_counts, running_totals)
        if total <= max_chunks
    ]
    frequent_chunks = recurring_chunks.filter(col("level").isin(selected_levels))
    return frequent_chunks.select("chunk", tokenize("chunk").alias("ids"))


def _assemble_token_ids(
    chunks: TokenizedTexts, table: pa.Table, processor: SentencePieceProcessor
) -> pa.Array:
    """Look up or tokenize each distinct chunk, then concatenate the token ids in text order."""
    vocab_indices = pc.index_in(
        table["chunk"], chunks.vocabulary.cast(table["chunk"].type)
    )
    hit_indices = vocab_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(chunks.vocabulary)), hit_indices)
    encoded_misses = _encode_chunks(processor, chunks.vocabulary.take(miss_indices))
    ids = pa.concat_arrays(
        [
            *table["ids"].filter(vocab_indices.is_valid()).cast(_TOKEN_IDS_TYPE).chunks,
            encoded_misses,
        ]
    )
    ordered_ids = ids.take(
        np.argsort(np.concatenate([hit_indices, miss_indices]))[chunks.ids]
    )
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(chunks.bounds), ordered_ids.values
    )


@temporary_stages()
def _build_encoder(
    documents: DataFrame, model: PieceModel, max_chunks: int, text: str
) -> _Encoder:
    """Build and broadcast the chunk table for ``documents``, and return a batch encoder."""
    table = (
        build_chunk_table(documents, model, max_chunks, text).toArrow().combine_chunks()
    )
    broadcast_table = documents.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        for texts in batches:
            for batch_slice in slices(texts):
                yield _assemble_token_ids(
                    _split_chunks(texts[batch_slice]), broadcast_table.value, processor
                )

    return encode


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    id_lists = (row.values.drop_null().to_numpy().tolist() for row in ids)
    return pa.array(
        (processor.decode(row) if row else "" for row in id_lists), pa.string()
    )


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    max_chunks: int = TABLE_CHUNKS,
    text: str = "text",
) -> DataFrame:
    """Add ``ids``, matching SentencePiece's encoding of the full text without BOS or EOS tokens.

    Null or empty text gives no ids. Duplicate rows are preserved, and an existing ``ids`` column is
    replaced. ``max_chunks`` trades memory for speed and does not affect the result.
    """
    encode = arrow_udf(_build_encoder(documents, model, max_chunks, text), "array<int>")
    return documents.withColumn("ids", encode(sanitize_text(text)))


def decode_pieces(encoded: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text for each row's token ids. Nulls are treated as empty."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        return (_decode(processor, batch) for batch in batches)

    token_ids = coalesce(col(ids), array().cast("array<int>"))
    return encoded.withColumn("decoded", decode(token_ids))


def round_trip_pieces(
    documents: DataFrame,
    model: PieceModel,
    max_chunks: int = TABLE_CHUNKS,
    text: str = "text",
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one UDF, using half the Python workers."""
    encode = _build_encoder(documents, model, max_chunks, text)

    @arrow_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        return (
            make_struct_array(ids=ids, decoded=_decode(processor, ids))
            for ids in encode(batches)
        )

    return with_struct_fields(documents, round_trip(sanitize_text(text)))
