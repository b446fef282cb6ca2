import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from noteloom.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from noteloom.llm.queries import load_piece_model_file
from noteloom.llm.sentence_pieces import decode_tokens, encode_texts, load_model_file
from tests.llm.support import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def model_file(spark) -> bytes:
    return load_piece_model_file(spark)


@pytest.fixture(scope="module")
def both(model_file) -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel(model_file), SentencePieceProcessor(model_proto=model_file)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_unigram_model_file(byte_fallback: bool, *extra_pieces: str) -> bytes:
    """Build a unigram model file with synthetic pieces and scores and the standard NFKC normaliser."""
    rng = random.Random(8)
    vocab = {*"abcdf1i", SPACE_MARKER, *words(rng, 150, "abcd").split()}
    vocab |= {SPACE_MARKER + text for text in sorted(vocab - {SPACE_MARKER})[::2]}
    pieces = [("<unk>", 0.0, PieceType.UNKNOWN), ("<s>", 0.0, PieceType.CONTROL)]
    pieces += [("<sep>", 0.0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.uniform(2, 12), PieceType.NORMAL) for text in sorted(vocab)]
    pieces += [(text, -1.0, PieceType.NORMAL) for text in extra_pieces]
    serialized_pieces = [
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, kind)
        for text, score, kind in pieces
    ]
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    specs = encode_protobuf_field(
        2, encode_protobuf_field(35, byte_fallback)
    ) + encode_protobuf_field(3, normalizer.serialized_normalizer_spec())
    return (
        b"".join(encode_protobuf_field(1, piece) for piece in serialized_pieces) + specs
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.sampled_from([" ", " " * 19, "<s>", "<0x41>", "the", "\n"]))
)
def test_piece_model_matches_sentencepiece(both, parts):
    model, reference = both
    text = "".join(parts)
    ids = model.encode([text]).to_pylist()
    assert ids == reference.encode([text])
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))) == [
        text.replace(SPACE_MARKER, " ")
    ]


def test_chunking_long_text_preserves_token_ids(both):
    model, reference = both
    rng = random.Random(18)
    parts = ["the", " ", " " * 7, "\n", SPACE_MARKER, "日本", "🦦", "ing"]
    texts = ["".join(rng.choices(parts, k=100_000)), "", " " * 3001 + "a" * 3001, "b"]
    assert model.encode(texts).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_scores_and_normaliser(byte_fallback):
    model_file = make_unigram_model_file(byte_fallback)
    model = PieceModel(model_file)
    reference = SentencePieceProcessor(model_proto=model_file)
    rng = random.Random(9)
    texts = [
        " ".join("".join(rng.sample("abcd", 4)) for _ in range(5)) for _ in range(100)
    ]
    texts += [
        "",
        "  ab \t cd  ",
        "ａｂ ﬁ ①",
        "ab<sep>cd <s>",
        "a日本b",
        "<s>",
        "xyz a?! z",
    ]
    ids = model.encode(texts).to_pylist()
    assert ids == reference.encode(texts)
    assert model.decode(pa.array(ids)) == reference.decode(ids)


def test_multi_word_piece_is_not_split(spark):
    model_file = make_unigram_model_file(True, f"{SPACE_MARKER}ab{SPACE_MARKER}cd")
    row = encode_texts(
        table(spark, TEXT_SCHEMA, [(1, "ａb  cd " * 999)]), model_file
    ).first()
    assert (row.n_tokens, row.parity) == (999, True)


@pytest.mark.parametrize("damaged", [b"", b"\x0a\xff\x01abc", b"\xff" * 20])
def test_rejects_corrupt_model_files(damaged):
    with pytest.raises(ValueError):
        PieceModel(damaged)


def test_edge_case_rows_round_trip(spark, model_file, both):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "\0 🦦 ß\r\n",
        words(random.Random(10), 60_000),
    ]
    docs_df = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, [(None, text) for text in texts])
    )
    encoded_df = encode_texts(
        docs_df.coalesce(1).withColumn("n_tokens", docs_df.text), model_file
    )
    rows = decode_tokens(encoded_df, model_file, text_col="decoded").collect()
    assert [row.decoded for row in rows] == texts
    assert (rows[0].token_ids, rows[0].n_tokens, rows[0].round_trip) == (
        None,
        None,
        None,
    )
    for row in rows[1:]:
        assert row.token_ids == both[1].encode(row.text)
        assert (row.n_tokens, row.round_trip, row.parity) == (
            len(row.token_ids),
            True,
            True,
        )
    assert preserves_conflicting_columns(rows)


def test_literal_space_marker_fails_round_trip_check(spark, model_file):
    row = encode_texts(
        table(spark, TEXT_SCHEMA, [(1, f"a{SPACE_MARKER}b")]), model_file, verify=False
    ).first()
    assert (row.round_trip, row.parity) == (False, None)


def test_parity_is_false_when_model_differs_from_reference(spark, monkeypatch):
    mismatched_model = PieceModel(
        make_unigram_model_file(True, f"{SPACE_MARKER}ab{SPACE_MARKER}cd")
    )
    monkeypatch.setattr(
        "noteloom.llm.sentence_pieces.PieceModel", lambda _: mismatched_model
    )
    docs_df = table(
        spark, TEXT_SCHEMA, enumerate(["", "ab cd", "cd ab", None, "ab cd ab", ""])
    )
    rows = encode_texts(docs_df.coalesce(1), make_unigram_model_file(True)).collect()
    assert [row.parity for row in rows] == [True, False, True, None, False, True]


def test_decode_handles_special_invalid_and_null_ids(spark, model_file):
    id_lists = [[1, 272, 2], [32_000], [-1], [272, None], None, []]
    decoded_df = decode_tokens(
        table(spark, "token_ids array<int>", zip(id_lists)), model_file
    )
    assert [row.text for row in decoded_df.collect()] == [
        "the",
        None,
        None,
        None,
        None,
        "",
    ]


def test_empty_table(spark, model_file):
    assert encode_texts(table(spark, TEXT_SCHEMA, []), model_file).collect() == []


def test_model_file_is_read_only_on_driver(spark, model_file, tmp_path):
    (path := tmp_path / "_own copy.model").write_bytes(model_file)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    assert (
        load_model_file(spark, str(path)) == model_file
        and set(get_job_ids()) <= job_ids_before
    )
    for invalid_path in (tmp_path, tmp_path / "missing", path):
        with pytest.raises(ValueError, match="must be one model file"):
            load_model_file(spark, str(invalid_path), max_bytes=len(model_file) - 1)
