"""Pack documents into training sequences, placing similar documents next to each other.

Each document's tokens are feature-hashed into a short vector, which is projected onto the corpus's
principal components and mapped to a Hilbert curve. A range sort on the Hilbert key gives every
document its offset in a global token stream, which is then split into sequences. Only the final
sequence needs padding, and the layout is independent of the input partitioning.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from halfstar.functions.arrays import sizes_to_offsets, expand_group_indices
from halfstar.llm.arrays import (
    binary_rows,
    slices_by_bytes,
    concat_binary_rows,
    mix64,
    make_text_udf,
)
from halfstar.llm.corpus import DOC_KEY, select_with_doc_key, materialize_large_rows
from halfstar.llm.hilbert import hilbert_keys
from halfstar.llm.tokens import BatchEncoder
from halfstar.operators.ordering import with_cumulative_offsets
from halfstar.runtime import keeps_only_result

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1

HASHED_DIMENSIONS = 64
CURVE_DIMENSIONS = 4
CURVE_BITS = 15

# Each encoder call scans all of its in-memory state and needs 25x the input text size in memory.
ENCODING_BYTES = 4 << 20

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill ``sequence_length``-token sequences.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only
    ``end_id``. Ties on the Hilbert key are ordered by ``doc_id``, nulls last, and duplicate rows are
    packed separately. Long documents span as many sequences as needed. Other columns are ignored,
    and empty input returns an empty result.

    Pieces are computed lazily from a scratch table of token ids, which avoids a second copy of the
    corpus. Write the result inside a ``runtime.step`` so that the table is cleaned up right after.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file. Only the driver needs access to it.

    Returns:
        One row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids`` as
        little-endian unsigned 32-bit integers, ``doc_tokens``, and the output position as
        ``sequence_id`` and ``offset``, both contiguous from 0.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = BatchEncoder.from_json(file.read())
    stored_type = np.min_scalar_type(
        max(end_id, *encoder.tokenizer.get_vocab().values())
    )
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(vars(encoder))

    def encode(texts: pa.Array) -> pa.Array:
        return _encode_texts(
            texts, BatchEncoder(**encoder_broadcast.value), end_id, stored_type
        )

    udf_schema = "ids BINARY, doc_tokens BIGINT, vector BINARY"
    encoded = select_with_doc_key(docs).withColumn(
        "text", make_text_udf(encode, udf_schema, ENCODING_BYTES)("text")
    )
    encoded = encoded.selectExpr(
        "doc_id", *DOC_KEY, "text.*", "monotonically_increasing_id() AS row"
    )
    try:
        tokens = materialize_large_rows(encoded)
    finally:
        encoder_broadcast.unpersist()
    with_offsets = tokens.select("row", "doc_id", "ids", "doc_tokens").join(
        _compute_stream_offsets(tokens), "row"
    )
    split_fn = partial(
        _split_at_sequence_boundaries,
        sequence_length=sequence_length,
        stored_type=stored_type,
    )
    return with_offsets.mapInArrow(split_fn, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows of ``sequence_id, n_tokens, piece_offsets, ids``.

    Each sequence is padded to ``sequence_length`` unless its token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        expr("sum(length) AS n_tokens"),
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
    )
    ids_expr = "aggregate(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece))"
    n_bytes_expr = f"int(4 * IF(bit_count(n_tokens) = 1, n_tokens, {sequence_length}))"
    padded_expr = f"rpad({ids_expr}, {n_bytes_expr}, X'{padding_id.to_bytes(4, 'little').hex()}') AS ids"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.offset AS piece_offsets", padded_expr
    )


def _encode_texts(
    texts: pa.Array, encoder: BatchEncoder, end_id: int, stored_type: np.dtype
) -> pa.Array:
    """Return each text's token ids, token count and feature vector.

    The vector holds the square root of each hash bucket's relative frequency, quantized to a byte.
    """
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids.astype(stored_type), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    bucket_by_id = (
        mix64(np.arange(int(ids.max()) + 1)) % np.uint64(HASHED_DIMENSIONS)
    ).view(np.int64)
    counts = [
        np.bincount(bucket_by_id[ids[a:b]], None, HASHED_DIMENSIONS)
        for a, b in pairwise(offsets)
    ]
    doc_lengths = np.diff(offsets)
    vectors = np.rint(255 * np.sqrt(counts / doc_lengths[:, None])).astype(np.uint8)
    columns = {
        "ids": binary_rows(ids, offsets),
        "doc_tokens": doc_lengths,
        "vector": binary_rows(
            vectors.ravel(), HASHED_DIMENSIONS * np.arange(len(offsets))
        ),
    }
    return pa.record_batch(columns).to_struct_array()


@keeps_only_result
def _compute_stream_offsets(tokens: DataFrame) -> DataFrame:
    """Compute each ``row``'s stream offset, sorting only keys and lengths rather than token ids."""
    sort_keys = tokens.select(
        "row", *DOC_KEY, "doc_tokens", _hilbert_sort_key(tokens).alias("curve")
    )
    with_offsets = with_cumulative_offsets(
        materialize_large_rows(sort_keys),
        "position",
        "doc_tokens",
        ["curve", *DOC_KEY, "row"],
    )
    return with_offsets.select("row", "position")


def _hilbert_sort_key(tokens: DataFrame) -> Column:
    """Return the Hilbert key of ``vector`` projected onto the corpus's principal components."""
    partial_sums = tokens.select("vector").mapInArrow(
        _partition_moments, "sums ARRAY<BIGINT>"
    )
    totals = partial_sums.select(posexplode("sums")).groupBy("pos").sum("col").collect()
    sums = np.zeros((HASHED_DIMENSIONS + 1, HASHED_DIMENSIONS + 1))
    for flat_index, total in totals:
        sums.flat[flat_index] = total
    moments = sums / max(sums[0, 0], 1)
    mean = moments[0, 1:]
    variances, components = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    components = components[:, ::-1][:, :CURVE_DIMENSIONS] / np.sqrt(
        max(variances[-1], 1)
    )

    def compute_keys(vectors: pa.Array) -> pa.Array:
        unit_coords = 0.5 + np.arctan((_matrix(vectors) - mean) @ components) / np.pi
        return pa.array(hilbert_keys(unit_coords * (2**CURVE_BITS - 1), CURVE_BITS))

    return make_text_udf(compute_keys, "BIGINT")("vector")


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's count, sums and cross products, as integers for order independence."""
    sums = np.zeros((HASHED_DIMENSIONS + 1, HASHED_DIMENSIONS + 1), np.int64)
    for batch in batches:
        vectors = np.column_stack([np.ones(len(batch)), _matrix(batch["vector"])])
        sums += (vectors.T @ vectors).astype(np.int64)
    yield pa.record_batch({"sums": [sums.ravel()]})


def _matrix(vectors: pa.Array) -> np.ndarray:
    return concat_binary_rows(vectors, np.uint8).reshape(-1, HASHED_DIMENSIONS)


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], sequence_length: int, stored_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split documents into pieces at sequence boundaries, based on their stream offsets."""
    for docs in (
        batch[rows] for batch in batches for rows in slices_by_bytes(batch["ids"])
    ):
        doc_start = docs["position"].to_numpy()
        doc_length = docs["doc_tokens"].to_numpy()
        first_seq = doc_start // sequence_length
        last_seq = (doc_start + doc_length - 1) // sequence_length
        doc_idx, piece_idx = expand_group_indices(last_seq - first_seq + 1)
        sequence_id = first_seq[doc_idx] + piece_idx
        piece_start = np.maximum(doc_start[doc_idx], sequence_id * sequence_length)
        piece_length = (
            np.minimum(
                (doc_start + doc_length)[doc_idx], (sequence_id + 1) * sequence_length
            )
            - piece_start
        )
        ids = concat_binary_rows(docs["ids"], stored_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": piece_start - doc_start[doc_idx],
                "length": piece_length,
                "ids": binary_rows(ids, sizes_to_offsets(piece_length)),
                "doc_tokens": doc_length[doc_idx],
                "sequence_id": sequence_id,
                "offset": piece_start - sequence_id * sequence_length,
            }
        )
