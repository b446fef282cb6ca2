"""Encodes a corpus into SentencePiece ids and decodes it again, without a shuffle."""

import os
from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from noteloom.llm.batches import decode_in_chunks
from noteloom.llm.piece_model import PieceModel
from noteloom.llm.rows import pack_rows, unpack_rows
from noteloom.sources.folders import Folder

# Each distinct word is encoded once per chunk, so larger chunks save more work.
_CHUNK_BYTES = 4 << 20

# Texts that expose errors in the rebuilt normaliser, space marker, control pieces or byte fallback.
_PROBE_TEXTS = (
    "",
    " ",
    "  Two  spaces,\ta tab\r\nand a line end. ",
    "<s> and </s> and <unk> are only text",
    "Größe ﬁn Ａ１ 3.14",
    "日本語 Привет \N{OTTER}\N{OTTER}",
)

_ENCODED_TYPE = pa.struct(
    {"token_ids": pa.list_(pa.int32()), "round_trip": pa.bool_(), "parity": pa.bool_()}
)
_ENCODED_DDL = "token_ids array<int>, round_trip boolean, parity boolean"


def load_model_file(spark: SparkSession, path: str, max_bytes: int = 64 << 20) -> bytes:
    """Read a model from any file system Spark supports, and validate that it can be rebuilt.

    Only the driver opens the file, so executors don't need a copy. Raises `ValueError` if the
    rebuilt model and the `sentencepiece` library encode a probe text differently.
    """
    source = Folder(spark, path)
    statuses = list(source.file_system.globStatus(source.location) or ())
    if (
        len(statuses) != 1
        or not statuses[0].isFile()
        or statuses[0].getLen() > max_bytes
    ):
        raise ValueError(f"{path} must be one model file of at most {max_bytes} bytes")
    with closing(source.file_system.open(statuses[0].getPath())) as stream:
        model_file = bytes(stream.readAllBytes())
        probes = list(_PROBE_TEXTS)
    actual_ids = PieceModel(model_file).encode(probes).to_pylist()
    if actual_ids != SentencePieceProcessor(model_proto=model_file).encode(probes):
        raise ValueError(f"the model {path} can't be rebuilt faithfully")
    return model_file


def encode_texts(
    docs: DataFrame, model_file: bytes, text_col: str = "text", verify: bool = True
) -> DataFrame:
    """Tokenise each text without truncation, adding `token_ids` and their count `n_tokens`.

    `round_trip` indicates whether the ids decode to the exact input text. With `verify`, which
    doubles the cost, `parity` indicates whether the `sentencepiece` library gives the same ids;
    otherwise it is null. Each task uses one thread per CPU, with a minimum of two.

    Null text gives nulls, empty text gives no ids, and identical texts give identical ids. Other
    columns are kept unless they share a name with an output column. Empty input gives empty output.
    """
    model = PieceModel(model_file)

    @F.arrow_udf(_ENCODED_DDL)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault(
            "RAYON_NUM_THREADS", str(max(2, TaskContext.get().cpus()))
        )
        reference = SentencePieceProcessor(model_proto=model_file) if verify else None
        for texts in batches:
            chunks = decode_in_chunks(texts, _CHUNK_BYTES)
            encoded = pa.concat_arrays(
                [_encode(chunk, model, reference) for chunk in chunks]
            )
            yield (
                pc.if_else(texts.is_valid(), encoded, None)
                if texts.null_count
                else encoded
            )

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    encoded = encode.asNondeterministic()(F.col(text_col).cast("binary"))
    return unpack_rows(
        pack_rows(docs, encoded.alias("encoded")),
        token_ids=F.col("encoded.token_ids"),
        n_tokens=F.array_size("encoded.token_ids"),
        round_trip=F.col("encoded.round_trip"),
        parity=F.col("encoded.parity"),
    )


def decode_tokens(
    df: DataFrame, model_file: bytes, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's token ids into `text_col`, replacing any existing column of that name.

    Control ids decode to empty strings. The text is null if the ids are null or any id is out of
    vocabulary.
    """
    model = PieceModel(model_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(model.decode(ids), pa.string())

    return df.withColumn(text_col, decode(F.col(ids_col).cast("array<long>")))


def _encode(
    texts: list[str], model: PieceModel, reference: SentencePieceProcessor | None
) -> pa.StructArray:
    ids = model.encode(texts)
    round_trip = [text == decoded for text, decoded in zip(texts, model.decode(ids))]
    parity = [None] * len(texts)
    if reference is not None:
        actual = np.split(np.asarray(ids.values), np.asarray(ids.offsets)[1:-1])
        parity = list(
            map(np.array_equal, actual, reference.encode_as_numpy(texts, num_threads=1))
        )
    flags = pa.array(round_trip, pa.bool_()), pa.array(parity, pa.bool_())
    return pa.StructArray.from_arrays([ids, *flags], type=_ENCODED_TYPE)
