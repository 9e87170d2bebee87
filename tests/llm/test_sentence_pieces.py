from hashlib import sha256
from random import Random

import pytest

from gaugeline.llm.queries import load_piece_model, piece_round_trips
from gaugeline.llm.sentence_pieces import (
    MARKER,
    PieceModel,
    build_chunk_table,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import make_df, table_rows, with_clashing_columns
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def test_digests_match_sentencepiece_library(spark, corpus, model):
    processor, expected = model.processor(), []
    for doc_id, text, _ in table_rows(corpus, "documents"):
        token_ids = processor.encode(text or "")
        hash_inputs = ",".join(map(str, token_ids)), (
            processor.decode(token_ids) if token_ids else ""
        )
        digests = (sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(piece_round_trips(spark, corpus), expected)


@pytest.mark.parametrize("max_chunks", [0, 20, 10**6])
def test_token_ids_are_independent_of_chunk_table_size(spark, model, max_chunks):
    rng = Random(0)
    parts = [" ", " ", "   ", MARKER, "\n", "\r", "the", "in", "g", "ß", "𝔘", "{"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    documents = with_clashing_columns(make_df(spark, "documents", enumerate(texts)))
    encoded_df = encode_pieces(documents, model, max_chunks)
    rows = decode_pieces(encoded_df, model).orderBy("doc_id").collect()
    assert [row.ids for row in rows] == model.processor().encode(texts)
    assert [row.decoded for row in rows] == [
        text.replace(MARKER, " ") for text in texts
    ]


def test_chunk_table_lists_most_frequent_repeated_chunks_once(spark, model):
    documents = make_df(
        spark, "documents", enumerate(["a a  b", "a  b c", "a"])
    ).repartition(3)
    expected = [
        (b" a", model.processor().encode("a")),
        (b"  b", model.processor().encode(" b")),
    ]
    assert_rows_equal(build_chunk_table(documents, model), expected)
    assert_rows_equal(build_chunk_table(documents, model, max_chunks=1), expected[:1])


def test_null_token_ids_decode_to_empty_string(spark, model):
    (token_id,) = model.processor().encode("a")
    encoded_df = spark.createDataFrame([(None,), ([None, token_id],)], "ids array<int>")
    assert_rows_equal(
        decode_pieces(encoded_df, model).select("decoded"), [("",), ("a",)]
    )


def test_rejects_model_with_pieces_crossing_whitespace_markers(model, tmp_path):
    # Deliberately corrupt the model by moving one piece's whitespace marker to its end.
    corrupted_model = model.content.replace(
        f"{MARKER}because".encode(), f"because{MARKER}".encode(), 1
    )
    (tmp_path / "crossing.model").write_bytes(corrupted_model)
    with pytest.raises(ValueError, match="do not end at white-space markers"):
        PieceModel.load(tmp_path / "crossing.model")
