"""An open-vocabulary maximum-entropy language model, trained on the full corpus.

A text is tokenized into its ASCII-lowercased words plus one end token. Context features use the words
themselves. Every token that recurs in training gets its own *symbol*, which the maximum-entropy model
predicts: the most frequent directly, and the rest through their spelling bucket. Singleton and unseen words
share one out-of-vocabulary (OOV) symbol per bucket with add-one smoothing, so singletons act as training
examples for unseen words. Every word therefore has a probability, and these sum to one for each context.

Exact counts for all words stay in a DataFrame. Tasks receive the model and a 64-bit key per recurring word,
both of which grow with the corpus, plus the counts of the ``common_words`` most frequent words. Counts for
rarer words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    positions_within_runs,
    select_sanitized_text,
    iter_text_slices,
    utf8_bytes,
)
from routeloom.llm.maxent import MaxEnt, aligned_copy
from routeloom.llm.partitioning import repartition_small_input
from routeloom.workspace import stage

_ROWS_PER_BLOCK = 512
_TASKS_PER_SUM = 256
_MIN_HASH_BITS = 17
_ROWS_PER_ROOT_OF_TOKENS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    There are ``width`` classes of ``width`` symbols; ``width`` must be even. Half the symbols are single words and
    half are spelling buckets, split ``width`` ways until each word seen at least ``min_count`` times has its own leaf.
    Features share ``2 ** hash_bits`` weight rows; by default this doubles when the token count quadruples.
    Documents are split by hash into ``phases``, so each is trained on once. Within a phase, tasks of about
    ``tokens_per_task`` tokens start from the same weights and train with a learning rate of at most ``rate``;
    their weight deltas are then averaged.
    """

    width: int = 32
    min_count: int = 2
    hash_bits: int | None = None
    common_words: int = 1 << 18
    phases: int = 2
    tokens_per_task: int = 5_000_000
    rate: float = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` holds every ``word`` and its ``count``; ``lexicon`` broadcasts the symbols and top word counts."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    network: MaxEnt


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every token of every row, including duplicate rows. Empty input gives a uniform model."""
    texts = select_sanitized_text(docs)
    counts = _count_words(repartition_small_input(texts), config.width)
    by_spelling = counts.groupBy("spelling").agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words")
    )
    spellings, token_counts, vocab_sizes = (
        column.to_numpy() for column in by_spelling.toArrow().columns
    )
    spelling_masses = np.bincount(
        spellings, token_counts + vocab_sizes, config.width**2 // 2
    )
    symbols, split_symbols = _symbols(
        _get_words_with_min_count(counts, config.min_count),
        spelling_masses,
        config.width,
    )
    frequent = _get_most_frequent_words(counts, config.common_words)
    lexicon = {
        "words": frequent["word"].combine_chunks().cast(pa.string()),
        "counts": frequent["count"].to_numpy(),
    }

    hash_bits = config.hash_bits or _hash_bits(int(token_counts.sum()))
    network = MaxEnt.untrained(
        symbols["masses"].reshape(-1, config.width), hash_bits, split_symbols
    )
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon | symbols)
    n_tasks = max(
        1, math.ceil(token_counts.sum() / config.phases / config.tokens_per_task)
    )
    for phase in range(config.phases):
        phase_texts = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(config.phases)) == phase
        ).coalesce(n_tasks)
        delta = _average_weight_deltas(
            _compute_weight_deltas(phase_texts, lexicon_bc, network, config.rate),
            n_tasks,
            network.weights.shape,
        )
        network = replace(network, weights=np.add(network.weights, delta, out=delta))
    return LanguageModel(
        counts, int(token_counts.sum()), int(vocab_sizes.sum()), lexicon_bc, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``n_tokens``, the number seen in training (``n_known``), and two log10 probabilities.

    ``score`` comes from the model and ``base_score`` from an add-one smoothed unigram baseline; ``perplexity``
    is the model's per-token perplexity. A null, empty or blank text has only the end token. Texts are never
    truncated, and duplicate rows and null ids are preserved.
    """
    lexicon_bc = model.lexicon
    network_bc = docs.sparkSession.sparkContext.broadcast(model.network)

    def score_batch(texts: pa.StringArray) -> list[pa.Array | np.ndarray]:
        tokens, sizes = _tokenize(texts)
        encoded = tokens.dictionary_encode()
        symbols, keys = _lookup_tokens(encoded, lexicon_bc.value)
        counts = _lookup_frequent_counts(encoded, lexicon_bc.value)
        log_probs = network_bc.value.log_probabilities(
            symbols, positions_within_runs(sizes), keys
        )
        per_count = log_probs / math.log(10) - np.log10(
            lexicon_bc.value["masses"][symbols]
        )
        offsets = sizes_to_offsets(sizes)
        rare_indices = np.flatnonzero(counts == 0)
        sums = (
            np.add.reduceat(values, offsets[:-1])
            for values in (per_count, np.log10(counts + 1))
        )
        return [
            sizes,
            *sums,
            to_list_array(
                tokens.take(rare_indices), np.searchsorted(rare_indices, offsets)
            ),
        ]

    schema = "n_tokens long, per_count double, log_counts double, rare array<string>"
    partial_scores = stage(
        map_texts(docs, score_batch, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Frequent words were already resolved from the broadcast lexicon, so no trained word is a hot key in this join.
    rare = partial_scores.select("row", F.explode("rare").alias("word")).join(
        model.counts, "word"
    )
    rare = rare.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )

    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
    total_score = log_counts + F.col("per_count")
    common = partial_scores.withColumn("n_common", n_tokens - F.size("rare")).drop(
        "rare"
    )
    return common.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (
            log_counts
            - n_tokens * math.log10(model.train_tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        total_score.alias("score"),
        F.pow(10.0, -total_score / n_tokens).alias("perplexity"),
    )


def _tokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all tokens and the token count per text. A trailing space yields the end token, an empty string."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten(), token_lists.value_lengths().to_numpy().astype(
        np.int64
    )


def _hash_spellings(words: pa.StringArray, count: int) -> np.ndarray:
    """Bucket each word by a hash of its first two bytes and last byte, which hint at language, form and punctuation."""
    data, offsets = utf8_bytes(words)
    data, starts, lasts = np.append(data, np.uint8(0)), offsets[:-1], offsets[1:] - 1
    first, second, last = (
        data[idx].astype(np.int64)
        for idx in (starts, np.minimum(starts + 1, lasts), lasts)
    )
    return (
        (first << 16 | second << 8 | last) * (lasts >= starts) * 0x9E3779B1 >> 24
    ) % count


def _hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = utf8_bytes(words)
    terms = (positions_within_runs(np.diff(offsets)) + 1 << 8 | data).view(np.uint64)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        terms *= np.uint64(multiplier)
        terms ^= terms >> 31
    return np.diff(sizes_to_offsets(terms.view(np.int64))[offsets])


def _hash_bits(n_tokens: int) -> int:
    return max(
        _MIN_HASH_BITS,
        round(math.log2(_ROWS_PER_ROOT_OF_TOKENS * math.sqrt(n_tokens + 1))),
    )


def _count_words(texts: DataFrame, width: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text_slice in iter_text_slices(batches):
            words, counts = _tokenize(text_slice)[0].value_counts().flatten()
            spellings = _hash_spellings(words, width**2 // 2).astype(np.int32)
            yield pa.record_batch(
                {"word": words, "spelling": spellings, "count": counts}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word string, spelling int, count long"
    )
    return stage(
        partial_counts.groupBy("word", "spelling").agg(F.sum("count").alias("count"))
    )


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` top words by descending count, dropping all words of a tie that spans the limit.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so their histogram is small enough to collect.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    frequencies, n_words = (
        column.to_numpy()
        for column in histogram.sort_by([("count", "descending")]).columns
    )
    cutoff = int(frequencies[np.cumsum(n_words) > limit].max(initial=0))
    frequent = counts.filter(F.col("count") > cutoff).toArrow()
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])


def _get_words_with_min_count(counts: DataFrame, min_count: int) -> pa.Table:
    """Return ``key``, ``spelling`` and ``count`` for words seen at least ``min_count`` times, most frequent first."""

    def add_hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other_columns, words in iter_text_slices(batches):
            yield other_columns.append_column("key", pa.array(_hash_words(words)))

    words = counts.filter(F.col("count") >= min_count).select(
        "spelling", "count", F.col("word").alias("text")
    )
    table = words.mapInArrow(
        add_hash_keys, "spelling int, count long, key long"
    ).toArrow()
    return table.sort_by([("count", "descending"), ("key", "ascending")])


def _symbols(
    vocab: pa.Table, spelling_masses: np.ndarray, width: int
) -> tuple[dict, list[int]]:
    """Return the lookup tables for word symbols, OOV symbols and masses, and the symbols that are split further.

    Symbols are numbered by descending mass, so each softmax covers symbols of similar frequency. A word's
    mass is its count plus one, and each spelling bucket reserves one more for unseen words.
    """
    n_buckets = len(spelling_masses)
    keys, spellings, counts = (
        vocab[name].to_numpy() for name in ("key", "spelling", "count")
    )
    word_masses = counts[:n_buckets] + 1
    bucket_masses = (
        spelling_masses + 1 - np.bincount(spellings[:n_buckets], word_masses, n_buckets)
    )
    top_masses = np.concatenate(
        [bucket_masses, word_masses, np.zeros(n_buckets - len(word_masses))]
    )
    order = np.argsort(-top_masses, kind="stable")
    top_symbols = np.argsort(order).astype(np.int32)

    symbols = np.empty(len(keys), np.int32)
    oov_symbols = top_symbols[:n_buckets].copy()
    symbols[:n_buckets] = top_symbols[n_buckets : n_buckets + len(word_masses)]
    masses, split_symbols = [top_masses[order]], []
    by_spelling = n_buckets + np.argsort(spellings[n_buckets:], kind="stable")
    offsets = sizes_to_offsets(np.bincount(spellings[n_buckets:], minlength=n_buckets))
    for spelling in np.flatnonzero(np.diff(offsets)):
        members = by_spelling[offsets[spelling] : offsets[spelling + 1]]
        leaf_masses = np.append(
            counts[members] + 1, bucket_masses[spelling] - (counts[members] + 1).sum()
        )
        tree, leaf_nodes = _build_softmax_tree(leaf_masses, width)
        first_symbol = (width + len(split_symbols)) * width
        symbols[members], oov_symbols[spelling] = (
            first_symbol + leaf_nodes[:-1],
            first_symbol + leaf_nodes[-1],
        )
        split_symbols += [
            top_symbols[spelling],
            *range(first_symbol, first_symbol + len(tree) // width - 1),
        ]
        masses.append(tree)

    by_key = np.argsort(keys)
    lookup = {
        "keys": keys[by_key],
        "symbols": symbols[by_key],
        "spelling_symbols": oov_symbols,
    }
    return lookup | {"masses": np.concatenate(masses)}, split_symbols


def _build_softmax_tree(
    leaf_masses: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return node masses and leaf indices for a minimum-depth tree over two or more leaves, heaviest nearest the root.

    The first ``width`` nodes are the root's children, the next ``width`` are node zero's children, and so on.
    """
    n_internal = math.ceil((len(leaf_masses) - 1) / (width - 1)) - 1
    leaf_nodes = n_internal + np.argsort(np.argsort(-leaf_masses, kind="stable"))
    masses = np.zeros((n_internal + 1) * width)
    masses[leaf_nodes] = leaf_masses
    for node in reversed(range(n_internal)):
        masses[node] = masses[(node + 1) * width : (node + 2) * width].sum()
    return masses, leaf_nodes


def _lookup_tokens(
    tokens: pa.StringArray | pa.DictionaryArray, lexicon: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's symbol and hash key."""
    encoded = tokens.dictionary_encode()
    vocab_keys = lexicon["keys"]
    oov_symbols = lexicon["spelling_symbols"]
    keys = _hash_words(encoded.dictionary)
    symbols = oov_symbols[_hash_spellings(encoded.dictionary, len(oov_symbols))]
    if len(vocab_keys):
        order = np.argsort(keys)
        positions = np.searchsorted(vocab_keys, keys[order]).clip(
            max=len(vocab_keys) - 1
        )
        found = vocab_keys[positions] == keys[order]
        symbols[order[found]] = lexicon["symbols"][positions[found]]
    indices = encoded.indices.to_numpy()
    return symbols[indices], keys[indices]


def _lookup_frequent_counts(encoded: pa.DictionaryArray, lexicon: dict) -> np.ndarray:
    """Return each token's count if it is frequent, else zero. The lookup hashes the slice's words, the smaller side."""
    counts = np.zeros(len(encoded.dictionary) + 1, np.int64)
    counts[
        pc.index_in(lexicon["words"], encoded.dictionary).fill_null(-1).to_numpy()
    ] = lexicon["counts"]
    return counts[encoded.indices.to_numpy()]


def _compute_weight_deltas(
    texts: DataFrame, lexicon_bc: Broadcast, network: MaxEnt, rate: float
) -> DataFrame:
    """Train on each partition and return its weight deltas and per-row update counts for each ``block``."""
    # Broadcasts are stored on every machine's disk, so all-zero weights are sent as a single row.
    shape = network.weights.shape
    payload = (
        network
        if network.weights.any()
        else replace(network, weights=network.weights[:1])
    )
    network_bc = texts.sparkSession.sparkContext.broadcast(payload)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights = np.broadcast_to(network_bc.value.weights, shape)
        local_network = replace(network_bc.value, weights=aligned_copy(initial_weights))
        uses = np.zeros(len(local_network.weights), np.float32)
        for _, text_slice in iter_text_slices(batches):
            tokens, sizes = _tokenize(text_slice)
            symbols, keys = _lookup_tokens(tokens, lexicon_bc.value)
            local_network.learn(symbols, positions_within_runs(sizes), keys, uses, rate)
        for start in range(0, len(uses), _ROWS_PER_BLOCK):
            rows = slice(start, start + _ROWS_PER_BLOCK)
            yield pa.record_batch(
                _pack_deltas(
                    start,
                    local_network.weights[rows] - initial_weights[rows],
                    uses[rows],
                )
            )

    return texts.mapInArrow(train_partition, "block long, change binary, uses binary")


def _average_weight_deltas(
    deltas: DataFrame, n_tasks: int, shape: tuple[int, int]
) -> np.ndarray:
    """Average each row's deltas, weighted by update count, using a tree aggregation with fan-in ``_TASKS_PER_SUM``."""

    def merge_deltas(group: pa.Table) -> pa.Table:
        partials, uses = (
            np.stack(arrays)
            for arrays in zip(
                *(_unpack_deltas(row, shape[1]) for row in group.to_pylist())
            )
        )
        # Sum in double precision so the result doesn't depend on the order in which blocks arrive.
        total_uses = uses.sum(axis=0, dtype=np.float64)
        mean = (partials.astype(np.float64) * uses[:, :, None]).sum(
            axis=0
        ) / np.maximum(total_uses, 1)[:, None]
        return pa.table(
            _pack_deltas(group["block"][0].as_py(), mean, total_uses)
            | {"node": group["node"][:1]}
        )

    deltas = deltas.withColumn("node", F.spark_partition_id())
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _TASKS_PER_SUM)
        grouped = deltas.withColumn("node", F.col("node") % n_tasks).groupBy(
            "block", "node"
        )
        deltas = grouped.applyInArrow(
            merge_deltas, "block long, change binary, uses binary, node int"
        )

    average = np.zeros(shape, np.float32)
    for block in deltas.toArrow().to_pylist():
        average[block["block"] : block["block"] + _ROWS_PER_BLOCK] = _unpack_deltas(
            block, shape[1]
        )[0]
    return average


def _pack_deltas(
    first_row: int, change: np.ndarray, uses: np.ndarray
) -> dict[str, list]:
    """Serialize deltas as float16, storing low and high bytes separately because only the high bytes compress."""
    planes = change.astype(np.float16).view(np.uint8).reshape(-1, 2).T
    packed = planes[0].tobytes() + pa.compress(
        planes[1].tobytes(), "zstd", asbytes=True
    )
    return {
        "block": [first_row],
        "change": [packed],
        "uses": [uses.astype(np.float32).tobytes()],
    }


def _unpack_deltas(block: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    uses = np.frombuffer(block["uses"], np.float32)
    packed = block["change"]
    size = len(uses) * width
    planes = packed[:size], pa.decompress(packed[size:], size, "zstd")
    deltas = np.stack(
        [np.frombuffer(plane, np.uint8) for plane in planes], axis=1
    ).view(np.float16)
    return deltas.reshape(len(uses), width), uses
