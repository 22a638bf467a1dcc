"""Count tokens using a tokenizer compiled into finite-state transducers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.documents import DOCUMENT_KEY, select_keyed_texts, broadcast_model
from shopstrata.llm.tokenizer import CompiledTokenizer, get_default_vocabulary_path

CHUNK_SIZE = 1 << 16

# All transducer states converge between a non-whitespace character and a space or newline. A chunk that ends there
# has a constant transition map, so chunks can be counted independently and summed.
_CHUNK_BOUNDARY_PATTERN = r"(?<=[^\s\p{Z}\x85])(?=[ \n])|\z"


def count_tokens(
    docs_df: DataFrame, vocabulary_path: str | None = None, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without materializing token ids.

    ``vocabulary_path`` points to a byte-level BPE file; see :class:`CompiledTokenizer`. Texts of up to ``chunk_size``
    bytes are counted without a shuffle. Longer texts are split into chunks and rebalanced across the cluster, which
    gives the same count.

    A null or empty text has zero bytes and tokens. Each input row produces one output row, even if its id is null or
    duplicated. Empty input returns no rows, and extra columns are ignored.
    """
    tokenizer = broadcast_model(
        docs_df.sparkSession,
        CompiledTokenizer(vocabulary_path or get_default_vocabulary_path()),
    )

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.value.count(texts), pa.int64())

    size_cols = F.octet_length("text").cast("long").alias("n_bytes"), count_tokens_udf(
        "text"
    ).alias("n_tokens")
    is_long = (F.octet_length(F.col("text").cast("string")) > chunk_size).eqNullSafe(
        True
    )
    short_counts_df = select_keyed_texts(docs_df.filter(~is_long)).select(
        "doc_id", *size_cols
    )

    text_chunks = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{chunk_size}}}+.*?(?:{_CHUNK_BOUNDARY_PATTERN})"), 0
    )
    chunks_df = select_keyed_texts(docs_df.filter(is_long)).select(
        *DOCUMENT_KEY, F.posexplode(text_chunks).alias("chunk", "text")
    )
    chunk_counts_df = chunks_df.hint("rebalance", *DOCUMENT_KEY, "chunk").select(
        *DOCUMENT_KEY, "chunk", *size_cols
    )
    n_copies = F.count_if(F.col("chunk") == 0)
    long_counts_df = chunk_counts_df.groupBy(DOCUMENT_KEY).agg(
        F.array_repeat("doc_id", n_copies.cast("int")).alias("ids"),
        *[
            (F.sum(col_name) / n_copies).cast("long").alias(col_name)
            for col_name in ("n_bytes", "n_tokens")
        ],
    )
    return short_counts_df.union(
        long_counts_df.select(F.explode("ids"), "n_bytes", "n_tokens")
    )
