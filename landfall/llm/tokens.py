"""Encode documents to token ids and decode them again, without a shuffle.

The tokenizer is a byte-level BPE file from the ``tokenizers`` library, and results match that
library's. The file is read on the driver, and its lookup tables are sent to the tasks.
"""

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from landfall.functions.text import column
from landfall.llm.byte_pairs import Codec
from landfall.llm.tables import with_struct_fields
from landfall.llm.texts import map_text_batches, sanitize_text


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Tokenize each document, adding ``token_ids`` and ``n_tokens``.

    No special tokens are inserted, and texts are never truncated or padded. A special token that
    appears literally in the text is encoded as that token.

    Null and empty texts have no tokens. Duplicate rows are each encoded, and empty input gives
    empty output. Other columns pass through, nulls included, unless replaced by an output column of
    the same name.
    """
    ids = map_text_batches(Codec(tokenizer).encode, "array<int>", sanitize_text(text))
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


def decode_documents(
    df: DataFrame, tokenizer: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. A null list decodes to an empty
    string, and null or unknown ids are skipped. Rows and columns are handled as in
    ``encode_documents``.
    """
    codec = Codec(tokenizer)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("decoded", arrow_udf(decode, "string")(column(token_ids)))


def round_trip_documents(
    docs: DataFrame, tokenizer: str, text: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``token_bytes`` and ``decoded``.

    ``token_bytes`` holds the ids as little-endian uint32 values, the format of training shards.
    Texts, rows and columns are handled as in ``encode_documents``.
    """
    codec = Codec(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        token_bytes = [
            row_ids.values.to_numpy().astype("<u4").tobytes() for row_ids in ids
        ]
        columns = [
            ids.value_lengths().cast(pa.int64()),
            pa.array(token_bytes),
            codec.decode(ids),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "token_bytes", "decoded"]
        )

    schema = "n_tokens bigint, token_bytes binary, decoded string"
    return with_struct_fields(
        docs, map_text_batches(encode_and_decode, schema, sanitize_text(text))
    )
