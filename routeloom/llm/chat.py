"""Chat formatting that turns one dialogue into a training example for each of its participants."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    chunk_by_size,
    sizes_to_offsets,
    utf8_bytes,
)
from routeloom.llm.partitioning import salted_join, add_exclusive_prefix_sum
from routeloom.llm.pieces import Vocabulary
from routeloom.llm.texts import text_or_empty
from routeloom.workspace import stage

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_PART = 512
CONTEXT_TURNS = 32


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    turns_per_part: int = TURNS_PER_PART,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """Render each conversation once per speaker, with that speaker (the ``perspective``) as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. Other speakers
    become named users, except ``system_speakers``, which take the system role and get no perspective.
    A leading system message identifies the assistant. The result has the ``messages``, their ChatML
    ``text``, and ``loss_spans``: the code point range of each assistant message, including its end marker.
    ChatML markers in messages and names are escaped to prevent turn injection.

    A conversation of more than ``turns_per_part`` turns is split into consecutive parts, each rendered for
    its own speakers. Each later part is prefixed with the conversation's leading system turns and the
    preceding ``context_turns`` turns, all excluded from the loss spans. Every participant turn therefore
    contributes to the loss exactly once.

    Turns are ordered by number, nulls last, then by speaker and a hash of the text. Duplicate rows count
    once. Null texts are empty, null speakers are ``UNKNOWN_SPEAKER``, and null ids form one conversation.
    """
    speaker = F.coalesce(
        F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)
    ).alias("speaker")
    text = F.make_valid_utf8(text_or_empty())
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        speaker,
        F.xxhash64(text).alias("tie"),
    )
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        sort_key.alias("place"),
        text.alias("text"),
    )
    own_part = F.zeroifnull("own_part")
    turn = F.struct("place", "text", (F.col("part") == own_part).alias("is_own"))
    parts = (
        keyed_turns.join(
            _assign_later_parts(
                keyed_turns, system_speakers, turns_per_part, context_turns
            ),
            ["conversation", "place"],
            "left",
        )
        .withColumn("part", F.explode(F.sequence(own_part, F.zeroifnull("last_part"))))
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
        .withColumn(
            "speakers", F.filter("turns", lambda turn: turn.is_own).place.speaker
        )
    )
    speakers = F.array_except(
        "speakers", F.lit(list(system_speakers)).cast("array<string>")
    )
    perspectives = parts.withColumn("perspective", F.explode(speakers)).withColumn(
        "messages", _build_messages(system_speakers)
    )
    rendered = F.transform(
        "messages",
        lambda m: F.concat(_format_header(m), m.content, F.lit(f"{CLOSE}\n")),
    )
    num_loss_spans = F.size(
        F.filter("speakers", lambda name: name == F.col("perspective"))
    )
    return perspectives.select(
        "conversation.conv_id",
        "part",
        "perspective",
        "messages",
        F.array_join(rendered, "").alias("text"),
        F.slice(_loss_spans(), -num_loss_spans, num_loss_spans).alias("loss_spans"),
    )


def tokenize_with_loss_mask(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token ``ids`` of each rendered ``text`` and a ``loss_mask`` marking tokens that end in a loss span."""

    def tokenize_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            texts = texts.cast(pa.string())
            chunks = chunk_by_size(np.diff(utf8_bytes(texts)[1]), SLICE_BYTES)
            yield pa.concat_arrays(
                [
                    _encode_with_loss_mask(texts[chunk], spans[chunk], vocabulary)
                    for chunk in chunks
                ]
            )

    tokens = F.arrow_udf(tokenize_batches, "ids array<int>, loss_mask array<boolean>")(
        "text", "loss_spans"
    )
    return examples.withColumns({"ids": tokens.ids, "loss_mask": tokens.loss_mask})


def _assign_later_parts(
    keyed_turns: DataFrame,
    system_speakers: Sequence[str],
    turns_per_part: int,
    context_turns: int,
) -> DataFrame:
    """Return ``own_part`` and ``last_part`` for turns that appear after the first part. Shuffles only keys."""
    long_conversations = stage(
        keyed_turns.groupBy("conversation")
        .count()
        .filter(F.col("count") > turns_per_part)
    )
    turn_keys = keyed_turns.select("conversation", "place")
    if long_conversations.isEmpty():
        return turn_keys.withColumns(
            dict.fromkeys(("own_part", "last_part"), F.lit(0).cast("long"))
        ).limit(0)
    turn_keys = stage(
        salted_join(
            turn_keys, long_conversations, ["conversation"], "count", salt="place"
        )
        .drop("count")
        .distinct()
    )
    ranked = stage(
        add_exclusive_prefix_sum(
            turn_keys, ["conversation"], ["place"], F.lit(1), "rank"
        )
    )
    rank = F.col("rank")
    first_non_system_rank = F.min(
        F.when(~F.col("place.speaker").isin(*system_speakers), rank)
    ).alias("first_spoken")
    conversation_stats = stage(
        ranked.groupBy("conversation").agg(
            F.count("*").alias("count"), first_non_system_rank
        )
    )
    last_context_rank = F.when(
        rank < F.col("first_spoken"), F.col("count") - 1
    ).otherwise(rank + context_turns)
    part_ranges = salted_join(
        ranked, conversation_stats, ["conversation"], "count", salt="place"
    ).select(
        "conversation",
        "place",
        F.floor(rank / turns_per_part).alias("own_part"),
        F.floor(last_context_rank / turns_per_part).alias("last_part"),
    )
    return stage(part_ranges.filter(F.col("last_part") > 0))


def _build_messages(system_speakers: Sequence[str]) -> Column:
    def build_message(role: Column, name: Column, content: Column) -> Column:
        escaped = F.replace(content, F.lit("<|im_"), F.lit("<| im_"))
        return F.struct(
            role.alias("role"), name.alias("name"), escaped.alias("content")
        )

    def turn_to_message(turn: Column) -> Column:
        speaker = turn.place.speaker
        role = F.when(speaker == F.col("perspective"), "assistant").when(
            speaker.isin(*system_speakers), "system"
        )
        return build_message(
            role.otherwise("user"), F.when(role.isNull(), speaker), turn.text
        )

    system_prompt = F.concat(F.lit("You speak as "), "perspective", F.lit("."))
    system_message = build_message(
        F.lit("system"), F.lit(None).cast("string"), system_prompt
    )
    return F.concat(F.array(system_message), F.transform("turns", turn_to_message))


def _format_header(message: Column) -> Column:
    name = F.concat(F.lit(" name="), F.url_encode(message["name"]))
    return F.concat_ws("", F.lit(OPEN), message.role, name, F.lit("\n"))


def _loss_spans() -> Column:
    acc_type = "struct<length: int, spans: array<struct<start: int, end: int>>>"

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + F.length(_format_header(message))
        end = start + F.length(message.content) + len(CLOSE)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            end + 1,
            F.when(message.role == "assistant", extended_spans).otherwise(acc.spans),
        ).cast(acc_type)

    return F.reduce(
        "messages", F.struct(F.lit(0), F.array()).cast(acc_type), accumulate_spans
    ).spans


def _encode_with_loss_mask(
    texts: pa.StringArray, spans: pa.ListArray, vocabulary: Vocabulary
) -> pa.StructArray:
    ids = vocabulary.encode(texts)
    row_offsets = ids.offsets.to_numpy()
    token_rows = ids.value_parent_indices().to_numpy()
    char_offsets = sizes_to_offsets(vocabulary.character_counts[ids.values.to_numpy()])
    # The offset of each token's last character, excluding the leading space added by the tokenizer.
    last_char_offsets = (
        (token_rows << 32)
        + char_offsets[1:]
        - char_offsets[row_offsets[token_rows]]
        - 2
    )

    span_rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    span_bounds = np.stack(
        [
            (span_rows << 32) + offsets.to_numpy()
            for offsets in spans.flatten().flatten()
        ],
        axis=1,
    )
    loss_mask = (
        np.searchsorted(span_bounds.ravel(), last_char_offsets, "right") % 2 == 1
    )
    return pa.StructArray.from_arrays(
        [ids, to_list_array(loss_mask, row_offsets)], ["ids", "loss_mask"]
    )
