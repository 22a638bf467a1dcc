"""Score whole documents with a gated recurrent language model trained on the corpus itself.

1. Compute exact word counts over the training documents. This table grows with the corpus and stays distributed.
2. Broadcast the most frequent words and materialize each document once as token ids. Out-of-vocabulary words map to
   ``RARE_WORD_ID``, whose probability mass is distributed among them through a join with the exact counts.
3. Train for one epoch. Tasks train model replicas on shards of bounded size, which are averaged by tree aggregation
   after each round. Early rounds are short so that the replicas do not diverge at the start.
4. Score each document in full, carrying the hidden state across windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.batches import (
    Words,
    to_list_array,
    to_utf8_buffer,
    sizes_to_offsets,
    segment_sums,
    rebatch_by_text_size,
)
from shopstrata.llm.documents import key_columns, broadcast_model, sanitized_text
from shopstrata.llm.recurrent import END, RecurrentNetwork
from shopstrata.operators.joins import lookup_join
from shopstrata.scratch import materialize

RARE_WORD_ID = 1
SMOOTHING = 0.5

# The word count table represents the end-of-sequence (EOS) token as an empty string.
_EOS_TOKEN = ""
_MAX_LEXICON_WORD_LENGTH = 64
_REPLICAS_PER_AVERAGE = 24
_TOKENS_PER_BLOCK = 6_000_000

# Each distinct word is counted and looked up once per slice, so larger slices are more efficient here.
_SLICE_BYTES = 2200 << 10


@dataclass(frozen=True)
class ModelSettings:
    """Settings for a ``hidden_size``-unit network over up to ``vocabulary`` words seen at least ``min_count`` times.

    ``rounds`` gives the relative sizes of the training rounds. Counts for up to ``listed_words`` words are
    broadcast and the rest are joined; the counts are the same either way.
    """

    hidden_size: int = 16
    vocabulary: int = 8190
    min_count: int = 3
    classes: int = 48
    rounds: tuple[int, ...] = (1, 3, 12)
    tokens_per_shard: int = 2_000_000
    listed_words: int = 250_000

    def __post_init__(self) -> None:
        if not 0 <= self.vocabulary <= min(self.listed_words, 2**16 - 2):
            raise ValueError(
                "The vocabulary must fit in the listed words and in 16-bit ids."
            )


@dataclass(frozen=True)
class _Lexicon:
    """Broadcast words by descending frequency, plus training totals. The first ``n_modelled`` words have token ids."""

    words: pa.Array
    counts: np.ndarray
    n_modelled: int
    n_documents: int
    n_tokens: int
    n_distinct: int

    @property
    def total_mass(self) -> float:
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    @property
    def id_masses(self) -> np.ndarray:
        """The smoothed count of each token id."""
        eos_mass = self.n_documents + SMOOTHING
        vocab_masses = self.counts[: self.n_modelled] + SMOOTHING
        return np.concatenate(
            [
                [
                    eos_mass,
                    max(self.total_mass - eos_mass - vocab_masses.sum(), SMOOTHING),
                ],
                vocab_masses,
            ]
        )


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token appended. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities
    of the text: ``base_score`` from a unigram model with add-0.5 smoothing, and ``score`` from the network. Both map
    all unseen words to one unknown token, so they are comparable. ``perplexity`` is the network's per-token perplexity.

    A null or empty text contains only EOS, and a null ``held_out`` is treated as false. Every row is counted and scored
    independently, even with a null or duplicate id. Word frequency ties are broken by byte order. Without training
    rows the network stays untrained; empty input returns no rows. Extra columns are ignored.
    """
    texts = docs.select(
        *key_columns(),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitized_text().alias("text"),
    )
    word_counts = materialize(count_words(texts.filter(~F.col("held_out"))))
    lexicon = _build_lexicon(word_counts, settings)
    encoded = materialize(
        _encode(texts, lexicon).withColumn("row", F.monotonically_increasing_id())
    )
    network = _train(encoded.filter(~F.col("held_out")), lexicon, settings)

    unlisted_counts = lookup_join(
        encoded.select("row", F.explode("unlisted").alias("word")),
        word_counts,
        "word",
        "left",
    )
    unlisted_stats = unlisted_counts.groupBy("row").agg(
        F.count("count").alias("unlisted_known"),
        F.sum(
            F.log10((F.coalesce("count", F.lit(0)) + SMOOTHING) / lexicon.total_mass)
        ).alias("unlisted_score"),
    )
    scored = (
        encoded.drop("ids", "unlisted")
        .join(_score(encoded, network), "row")
        .join(unlisted_stats, "row", "left")
    )
    scored = scored.fillna(0, ["unlisted_known", "unlisted_score"])
    base_score = F.col("listed_score") + F.col("unlisted_score")
    rare_id_log_prob = math.log10(lexicon.id_masses[RARE_WORD_ID] / lexicon.total_mass)
    log_prob_given_rare = (
        F.col("rare_score")
        + F.col("unlisted_score")
        - F.col("n_rare") * rare_id_log_prob
    )
    score = F.col("log_likelihood") / math.log(10) + log_prob_given_rare
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("listed_known") + F.col("unlisted_known")).alias("n_known"),
        F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in ``text``. Map-side aggregation avoids hot keys from common words."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            words = Words.of(batch["text"])
            distinct_words = pa.concat_arrays(
                [words.distinct, pa.array([_EOS_TOKEN], words.distinct.type)]
            )
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "count": np.append(np.bincount(words.codes), len(batch)),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(word_counts: DataFrame, settings: ModelSettings) -> _Lexicon:
    """Build the lexicon, taking a frequency cutoff from the count histogram so only qualifying words are sorted."""
    count = F.col("count")
    is_eos = F.col("word") == _EOS_TOKEN
    totals = word_counts.agg(
        F.sum(F.when(is_eos, count)), F.sum(count), F.count("*")
    ).first()
    eligible_words = word_counts.filter(
        ~is_eos & (F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    )
    histogram = eligible_words.groupBy("count").agg(F.count("*").alias("n_words"))
    bins = histogram.orderBy(count.desc()).limit(settings.listed_words).collect()
    cumulative_sizes = accumulate(row["n_words"] for row in bins)
    valid_cutoffs = [
        row["count"]
        for row, size in zip(bins, cumulative_sizes, strict=True)
        if size <= settings.listed_words
    ]
    top_words = eligible_words.filter(
        count >= min(valid_cutoffs) if valid_cutoffs else F.lit(False)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    frequencies = top_words["count"].to_numpy()
    vocab_size = min(
        settings.vocabulary, int((frequencies >= settings.min_count).sum())
    )
    return _Lexicon(
        top_words["word"].combine_chunks(),
        frequencies,
        vocab_size,
        *(total or 0 for total in totals),
    )


def _encode(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each text as 16-bit ``ids``, with out-of-lexicon words in ``unlisted`` and unigram scores for the rest."""
    lexicon_broadcast = broadcast_model(texts.sparkSession, lexicon)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_lexicon = lexicon_broadcast.value
        log_probs_by_rank = np.append(
            np.log10((local_lexicon.counts + SMOOTHING) / local_lexicon.total_mass), 0
        )
        eos_score = math.log10(local_lexicon.id_masses[END] / local_lexicon.total_mass)
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            words = Words.of(batch["text"])
            ranks = (
                pc.index_in(words.distinct, local_lexicon.words)
                .fill_null(len(local_lexicon.words))
                .to_numpy()[words.codes]
            )
            is_rare = ranks >= local_lexicon.n_modelled
            is_unlisted = ranks == len(local_lexicon.words)
            scores = log_probs_by_rank[ranks]
            ids = np.insert(
                np.where(is_rare, RARE_WORD_ID, ranks + RARE_WORD_ID + 1).astype(
                    np.uint16
                ),
                words.offsets[1:],
                END,
            )
            byte_offsets = (sizes_to_offsets(words.sizes + 1) * ids.itemsize).astype(
                np.int32
            )
            n_unlisted = segment_sums(is_unlisted, words.offsets, np.int64)
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "text_hash", "held_out")}
                | {
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(batch),
                        [None, *map(pa.py_buffer, (byte_offsets, ids))],
                    ),
                    "unlisted": to_list_array(
                        words.distinct.take(words.codes[is_unlisted]),
                        sizes_to_offsets(n_unlisted),
                    ),
                    "n_tokens": words.sizes + 1,
                    "n_rare": segment_sums(is_rare, words.offsets, np.int64),
                    "listed_known": words.sizes
                    - n_unlisted
                    + (local_lexicon.n_documents > 0),
                    "listed_score": segment_sums(scores, words.offsets) + eos_score,
                    "rare_score": segment_sums(scores * is_rare, words.offsets),
                }
            )

    return texts.mapInArrow(
        encode_batches,
        "doc_id long, text_hash long, held_out boolean, ids binary, unlisted array<string>, "
        "n_tokens long, n_rare long, listed_known long, listed_score double, rare_score double",
    )


def _train(
    encoded: DataFrame, lexicon: _Lexicon, settings: ModelSettings
) -> RecurrentNetwork:
    network = RecurrentNetwork.from_counts(
        lexicon.id_masses, settings.hidden_size, settings.classes
    )
    hashed_docs = encoded.select(F.xxhash64("doc_id", "text_hash").alias("draw"), "ids")
    n_buckets = sum(settings.rounds)
    for start, stop in pairwise(accumulate(settings.rounds, initial=0)):
        round_docs = hashed_docs.filter(
            F.pmod("draw", F.lit(n_buckets)).between(start, stop - 1)
        )
        n_shards = math.ceil(
            lexicon.n_tokens * (stop - start) / n_buckets / settings.tokens_per_shard
        )
        network = _train_round(round_docs, network, max(1, n_shards))
    return network


def _train_round(
    round_docs: DataFrame, network: RecurrentNetwork, n_shards: int
) -> RecurrentNetwork:
    """Train and average one replica per shard. Sharding and order are deterministic, so task retries are idempotent."""
    network_broadcast = broadcast_model(round_docs.sparkSession, network)
    schema = "shard int, n_tokens long, state binary"

    def serialize_replica(
        shard_id: pa.Scalar, n_tokens: int, state: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "shard": [shard_id],
                "n_tokens": [n_tokens],
                "state": [state.astype(np.float32).tobytes()],
            }
        )

    def train_replica(shard: pa.Table) -> pa.Table:
        ids = np.frombuffer(to_utf8_buffer(shard.sort_by("draw")["ids"])[0], np.uint16)
        return serialize_replica(
            shard["shard"][0], len(ids), network_broadcast.value.trained_on(ids).state
        )

    def average_replicas(replicas: pa.Table) -> pa.Table:
        token_counts = replicas["n_tokens"].to_numpy()
        mean_state = 0
        for i in np.argsort(replicas["shard"].to_numpy()):
            mean_state += np.frombuffer(
                replicas["state"][i].as_buffer(), np.float32
            ) * (token_counts[i] / token_counts.sum())
        return serialize_replica(
            replicas["parent"][0], int(token_counts.sum()), mean_state
        )

    sharded_docs = round_docs.withColumn(
        "shard", F.pmod(F.xxhash64("draw"), F.lit(n_shards)).cast("int")
    )
    replicas = (
        sharded_docs.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_replica, schema)
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _REPLICAS_PER_AVERAGE)
        by_parent = replicas.withColumn(
            "parent", F.col("shard") % n_shards
        ).repartitionById(n_shards, "parent")
        replicas = by_parent.groupBy("parent").applyInArrow(average_replicas, schema)
    for replica in replicas.collect():
        network = replace(
            network, state=np.frombuffer(replica["state"], np.float32).reshape(2, -1)
        )
    return network


def _score(encoded: DataFrame, network: RecurrentNetwork) -> DataFrame:
    network_broadcast = broadcast_model(encoded.sparkSession, network)

    def score_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(block)
        data, offsets = to_utf8_buffer(table["ids"])
        scores = network_broadcast.value.log_likelihoods(
            np.frombuffer(data, np.uint16), offsets // 2
        )
        return pa.record_batch(
            {"row": table["row"].combine_chunks(), "log_likelihood": scores}
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score batches in large blocks, since each block takes one step per token of its longest document."""
        block = []
        for batch in batches:
            block.append(batch)
            if sum(buffered.nbytes for buffered in block) >= 2 * _TOKENS_PER_BLOCK:
                yield score_block(block)
                block = []
        if block:
            yield score_block(block)

    return encoded.select("row", "ids").mapInArrow(
        score_batches, "row long, log_likelihood double"
    )
