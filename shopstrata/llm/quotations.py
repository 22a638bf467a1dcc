"""Convert message threads with quoted replies into clean chat transcripts, using only DataFrame operations.

A line's quote depth is its number of leading ``>`` markers, and consecutive lines of the same depth form a passage.
Quoted passages and each message's unquoted text are split into sentences and lines, which are hashed ignoring case,
whitespace and punctuation, so a quote still matches if it was truncated or rewrapped. Each hash in a passage votes
for the latest earlier message whose unquoted text contains it, which avoids a pairwise join on common phrases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.documents import sanitized_text
from shopstrata.llm.thread_order import depth_first_positions, with_previous_eligible
from shopstrata.scratch import materialize

MESSAGES_PER_PART = 256

# The placeholders are the message's role and text, in that order.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# Treat a fenced code block as one line, so that a prompt such as ">>>" inside it is not parsed as a quote.
_LINE_PATTERN = r"(?msd)^```.*?^```[^\n]*+|^[^\n]*+"
_QUOTE_PREFIX_PATTERN = r"^[ \t>]*+"

# Attribution lines that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?s)\A.{0,200}(?:wrote|writes|schrieb.{0,100}|a écrit|escribió) ?:\s*\z"
)


def link_replies(messages_df: DataFrame) -> DataFrame:
    """Strip quotes from ``messages_df`` (``conv_id``, ``turn``, ``role``, ``text``) and compute the reply order.

    A message's parent is the source of its least nested passage, with ties broken by most votes. If no passage can
    be matched, the parent is the previous message. ``position`` is the zero-based depth-first index within each
    conversation, with the oldest replies first. Also returns the four input columns, ``reply_to`` (the parent's
    turn), ``n_quotes``, ``n_linked`` (quotes that were at least half matched) and ``quote_depth``.

    Rows are deduplicated on all four columns. Ties on turn are broken by role and text digest, and null turns sort
    last. Null ids form one conversation. Null texts and quote-only messages produce empty text. Empty input returns
    no rows, and extra columns are ignored.

    Texts are parsed before any shuffle. Only hashes are sorted and linked, and the texts are joined back at the end.
    """
    digest = F.unhex(F.md5(sanitized_text())).alias("digest")
    texts_df = messages_df.select(
        "conv_id", "turn", "role", digest, sanitized_text().alias("text")
    )
    parsed_df = materialize(
        _parse_messages(texts_df).withColumn("row", F.monotonically_increasing_id())
    )
    sequenced_df = materialize(_assign_message_positions(parsed_df))
    links_df = materialize(
        _find_parent_links(parsed_df.join(sequenced_df.drop("turn"), "row"))
    )
    positions_df = depth_first_positions(
        links_df.select(F.col("conv_id").alias("tree"), "place", "parent")
    )

    parents_df = sequenced_df.select(
        F.col("place").alias("parent"), F.col("turn").alias("reply_to")
    )
    replies_df = links_df.join(parents_df, "parent").select(
        "place", "reply_to", "n_linked"
    )
    ordered_df = (
        sequenced_df.drop("turn")
        .join(positions_df, "place")
        .join(replies_df, "place", "left")
    )
    return parsed_df.join(ordered_df, "row").select(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "reply_to",
        F.size("passages").alias("n_quotes"),
        F.coalesce("n_linked", F.lit(0)).cast("int").alias("n_linked"),
        F.coalesce(F.array_max("passages.depth"), F.lit(0)).alias("quote_depth"),
    )


def format_transcripts(
    linked_df: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format the output of :func:`link_replies`. Long conversations are split into parts rather than truncated.

    Returns ``conv_id``, ``part``, ``transcript``, the per-message arrays ``turns`` and ``reply_to``, and the
    totals ``n_quotes`` and ``n_linked``. A null role is rendered as ``unknown``.
    """
    formatted = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("formatted")
    parts_df = linked_df.groupBy(
        "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("position", "turn", "reply_to", formatted))
        ).alias("messages"),
        *[F.sum(col_name).alias(col_name) for col_name in ("n_quotes", "n_linked")],
    )
    transcript = F.array_join("messages.formatted", "").alias("transcript")
    turns = F.col("messages.turn").alias("turns")
    return parts_df.select(
        "conv_id",
        "part",
        transcript,
        turns,
        "messages.reply_to",
        "n_quotes",
        "n_linked",
    )


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Strip quotes from ``text``, and add the remaining text's hashed ``phrases`` and the quoted ``passages``."""

    def get_line(index: Column) -> Column:
        return F.get("lines", index)

    def get_depth(index: Column) -> Column:
        return F.coalesce(F.get("depths", index), F.lit(0))

    def is_body_line(text: Column, index: Column) -> Column:
        precedes_quote = (get_depth(index + 1) > 0) | (
            get_depth(index + 2) > 0
        ) & get_line(index + 1).rlike(r"\A\s*\z")
        return (get_depth(index) == 0) & ~(
            precedes_quote & text.rlike(_ATTRIBUTION_PATTERN)
        )

    def extract_quote(start: Column, end: Column) -> Column:
        stripped_lines = F.transform(
            F.sequence(start, end),
            lambda i: F.regexp_replace(get_line(i), _QUOTE_PREFIX_PATTERN, ""),
        )
        return _normalise_text(
            F.array_join(
                F.filter(
                    stripped_lines, lambda text: ~text.rlike(_ATTRIBUTION_PATTERN)
                ),
                "\n",
            )
        )

    def build_passage(start: Column, text: Column) -> Column:
        size = F.length(F.regexp_replace(text, r"[.!?\n]", ""))
        return F.struct(
            get_depth(start).alias("depth"),
            size.alias("size"),
            _hash_phrases(text).alias("phrases"),
        )

    def find_boundaries(direction: int) -> Column:
        indices = F.sequence(F.lit(0), F.size("lines"))
        return F.filter(
            indices,
            lambda i: (get_depth(i) > 0) & (get_depth(i) != get_depth(i + direction)),
        )

    depths = F.transform(
        "lines",
        lambda text: F.regexp_count(
            F.regexp_extract(text, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        ),
    )
    body_text = F.btrim(
        F.array_join(F.filter("lines", is_body_line), "\n"), F.lit("\r\n")
    )
    return (
        messages_df.withColumn(
            "lines", F.regexp_extract_all("text", F.lit(_LINE_PATTERN), 0)
        )
        .withColumn("depths", depths)
        .withColumns(
            {
                "text": body_text,
                "firsts": find_boundaries(-1),
                "lasts": find_boundaries(1),
            }
        )
        .withColumns(
            {
                "own": _normalise_text(F.col("text")),
                "quoted": F.zip_with("firsts", "lasts", extract_quote),
            }
        )
        .withColumns(
            {
                "phrases": _hash_phrases(F.col("own"))["phrase"],
                "passages": F.zip_with("firsts", "quoted", build_passage),
            }
        )
        .select(*messages_df.columns, "phrases", "passages")
    )


def _normalise_text(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{LD}.!?\n]++", "")


def _hash_phrases(normalised_text: Column) -> Column:
    """Return the hash and length of each distinct sentence and line."""
    sentences = F.split(
        F.replace(F.replace(normalised_text, F.lit("\n\n"), F.lit(".")), F.lit("\n")),
        "[.!?]",
    )
    lines = F.split(F.regexp_replace(normalised_text, "[.!?]", ""), "\n")
    phrases = F.array_remove(F.array_union(sentences, lines), "")
    return F.transform(
        phrases,
        lambda text: F.struct(
            F.xxhash64(text).alias("phrase"), F.length(text).alias("votes")
        ),
    )


def _assign_message_positions(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate messages, returning ``row``, ``turn`` and a ``place`` that increases within each conversation."""
    dedup_keys = ("conv_id", "turn", "role", "digest")
    deduped_df = (
        parsed_df.groupBy(*dedup_keys)
        .agg(F.min("row").alias("row"))
        .orderBy(*map(F.asc_nulls_last, dedup_keys))
    )
    return deduped_df.select(
        "row", "turn", F.monotonically_increasing_id().alias("place")
    )


def _find_parent_links(parsed_df: DataFrame) -> DataFrame:
    """Return each message's ``conv_id``, ``place``, ``n_linked`` and ``parent`` (the parent's ``place``)."""
    sources_df = parsed_df.select(
        "conv_id",
        "place",
        F.explode("phrases").alias("phrase"),
        F.lit(True).alias("is_source"),
    )
    passages_df = parsed_df.select(
        "conv_id", "place", F.posexplode("passages").alias("passage", "quoted")
    )
    quotes_df = passages_df.select(
        "conv_id",
        "place",
        "passage",
        "quoted.depth",
        "quoted.size",
        F.inline("quoted.phrases"),
    )
    # Every message is both a source and a quote of the null phrase, giving it a fallback link to the previous message.
    fallback_df = parsed_df.select(
        "conv_id", "place", F.lit(-1).alias("passage"), F.lit(True).alias("is_source")
    )
    occurrences_df = sources_df.unionByName(
        quotes_df, allowMissingColumns=True
    ).unionByName(fallback_df, allowMissingColumns=True)
    resolved_df = with_previous_eligible(
        occurrences_df, ["conv_id", "phrase"], F.col("is_source"), "source"
    ).dropna(subset="passage")

    # A message's votes are bounded by its own length, so one shuffle serves both aggregations.
    grouped_votes = resolved_df.repartition("place").groupBy(
        "conv_id", "place", "passage", "depth", "size", "source"
    )
    is_matched = F.col("source").isNotNull() & (2 * F.col("votes") >= F.col("size"))
    return (
        grouped_votes.agg(F.sum("votes").alias("votes"))
        .groupBy("conv_id", "place")
        .agg(
            F.count_distinct(F.when(is_matched, F.col("passage"))).alias("n_linked"),
            F.coalesce(
                F.max(F.when(is_matched, F.struct(-F.col("depth"), "votes", "source")))[
                    "source"
                ],
                F.max(F.when(F.col("passage") < 0, F.col("source"))),
            ).alias("parent"),
        )
    )
