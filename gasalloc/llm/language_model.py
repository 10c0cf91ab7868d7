"""Train an n-gram language model on a whole corpus, and score documents with it.

The model is unpruned interpolated Kneser-Ney over an add-one smoothed unigram. It is stored in a folder as
Elias-Fano tries, one per order and shard. No process holds more than a shard or two: training shuffles counts
to the task that builds a shard, and scoring shuffles n-grams to the tasks that memory-map it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    xxhash64,
)

from gasalloc import filesystem
from gasalloc.execution import (
    CheckpointedTable,
    pin,
    releasing_shuffles,
    replicate_rows,
    materialize_to_parquet,
)
from gasalloc.llm import storage
from gasalloc.llm.documents import row_key, clean_text
from gasalloc.llm.ngram_blocks import (
    BOUNDARY,
    MIN_WORD_HASH,
    FIRST_WORD_ID,
    MAX_ID_BITS,
    RARE,
    Lexicon,
    sum_counts_by_key,
    lowercase_and_hash_words,
    pack_blocks,
    prefix_bounds,
    group_by_shard,
    to_lower_order,
    compute_sort_keys,
    unpack_blocks,
)
from gasalloc.llm.tasks import add_computed_columns, map_batches, slice_bounds
from gasalloc.llm.trie import Trie, write_trie
from gasalloc.llm.words import lengths_to_offsets, sum_runs
from gasalloc.operators.skew import skew_join

_BLOCK_SCHEMA = "shard long, block binary"
_NGRAMS_PER_PASS = 1_000_000
# A shard is considered skewed if it receives this many counts per token it covers.
_SHARD_SKEW_FACTOR = 8
_BYTES_PER_COUNT = 4


@dataclass(frozen=True)
class LanguageModelConfig:
    """Hyperparameters and storage settings for a language model.

    N-grams distinguish all words. The most frequent repeated words get ids of ``word_bits`` bits in a broadcast
    lexicon, which keeps n-grams compact. All other (rare) words are shuffled as 64-bit hashes and get a local id
    in each trie that contains them. A shard covers about ``shard_tokens`` tokens, which determines task memory.
    Neither setting affects scores beyond the one-byte quantisation of probabilities.
    """

    order: int = 3
    discount: float = 0.9
    word_bits: int = 21
    shard_tokens: int = 2_500_000

    def __post_init__(self) -> None:
        if self.order < 2 or not 1 <= self.word_bits <= MAX_ID_BITS:
            raise ValueError(
                f"the order must be at least 2, and an id must have 1 to {MAX_ID_BITS} bits"
            )
        if not 0 < self.discount < 1 or self.shard_tokens < 1:
            raise ValueError(
                "the discount must lie between 0 and 1, and a shard must hold a token"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A saved model. Words are keyed by a 64-bit hash; ``rare_words`` holds the counts of words not in the lexicon."""

    folder: str
    lexicon: Broadcast
    rare_words: CheckpointedTable

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        config: LanguageModelConfig = LanguageModelConfig(),
        text_column: str = "text",
    ) -> LanguageModel:
        """Train on every token of every row and save the model to an empty folder accessible to all executors.

        Tokens are ASCII-lowercased words plus an end-of-text marker for each text, including null and empty
        ones. Duplicate rows are counted each time. A model trained on an empty table scores every text as 0.
        """
        spark = docs.sparkSession
        folder = storage.require_empty_folder(spark, folder)
        texts = docs.select(clean_text(text_column).alias("text"))
        with releasing_shuffles(spark):
            grouped_by_word = map_batches(
                texts, _count_words, "word long, count long"
            ).groupBy("word")
            grouped_by_word.agg(F.sum("count").alias("count")).write.parquet(
                filesystem.join_path(folder, "words")
            )
            model = cls._open(spark, folder, config)
            blocks = map_batches(
                texts, partial(_count_ngrams, model.lexicon), _BLOCK_SCHEMA
            )
            shards = spark.range(model.lexicon.value.n_shards, numPartitions=1)
            for order in range(config.order, 1, -1):
                # Write tries even for shards without n-grams, so that a missing file is always an error.
                empty_block = lit(
                    *pack_blocks(
                        np.zeros((0, order), np.uint64), np.zeros(0), np.array([0, 0])
                    )
                )
                blocks = _preaggregate_skewed_shards(
                    blocks, model.lexicon.value, order
                ).union(shards.select("id", empty_block))
                partitioned_blocks = blocks.repartition("shard").sortWithinPartitions(
                    "shard"
                )
                build_tries = partial(
                    _build_tries, model.lexicon, folder, order, config.discount
                )
                blocks = map_batches(
                    partitioned_blocks,
                    build_tries,
                    _BLOCK_SCHEMA if order > 2 else "shard long, word long",
                )
            rare_counts = materialize_to_parquet(blocks, "predicted").join(
                model.rare_words.for_join(), "word"
            )
            rare_counts.groupBy("shard").applyInArrow(
                lambda table: _write_counts(folder, table), "shard long"
            ).count()
        filesystem.write_text(
            spark,
            filesystem.join_path(folder, "settings.json"),
            json.dumps(asdict(config)),
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model that has finished training."""
        config = json.loads(
            filesystem.read_text(spark, filesystem.join_path(folder, "settings.json"))
        )
        return cls._open(
            spark, filesystem.qualify_path(spark, folder), LanguageModelConfig(**config)
        )

    @classmethod
    def _open(
        cls, spark: SparkSession, folder: str, config: LanguageModelConfig
    ) -> LanguageModel:
        """Build the lexicon of repeated words, using the lowest count threshold at which they fit in the id space."""
        token_counts = spark.read.schema("word long, count long").parquet(
            filesystem.join_path(folder, "words")
        )
        word_counts = token_counts.dropna()
        # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
        histogram = (
            word_counts.groupBy("count")
            .agg(count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        counts = histogram["count"].to_numpy()
        words_per_count = histogram["words"].to_numpy()
        is_rare = (counts == 1) | (
            np.cumsum(words_per_count) > 2**config.word_bits - FIRST_WORD_ID
        )
        is_frequent = col("count") > int(counts[is_rare].max(initial=0))

        vocabulary = token_counts.where(is_frequent | isnull("word")).toArrow()
        n_texts = (
            vocabulary.filter(vocabulary["word"].is_null())["count"].to_numpy().sum()
        )
        vocabulary = vocabulary.drop_null().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        hashes = vocabulary["word"].to_numpy()
        sort_indices = np.argsort(hashes).astype(np.int32)
        lexicon = Lexicon(
            hashes[sort_indices],
            sort_indices + FIRST_WORD_ID,
            np.concatenate(
                (
                    [n_texts, (counts * words_per_count)[is_rare].sum()],
                    vocabulary["count"].to_numpy(),
                )
            ),
            config.order,
            config.shard_tokens,
        )
        rare_words = CheckpointedTable(
            word_counts.where(~is_frequent),
            int(words_per_count[is_rare].sum()),
            is_small=False,
        )
        return cls(folder, spark.sparkContext.broadcast(lexicon), rare_words)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each id with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``, ``perplexity``.

        ``score`` is the log10 probability of the full, untruncated text, and ``base_score`` is its unigram-only
        equivalent. ``n_known`` counts the tokens seen in training. A null or empty text is scored as just the
        end-of-text marker. Rows with null or duplicate ids each get their own result. Other columns are ignored,
        and empty input gives empty output.
        """
        counts = self.lexicon.value.counts
        broadcast_lexicon = self.lexicon
        train_tokens = int(counts.sum())
        # Add-one smoothing denominator: one extra count per distinct training token, plus one for all unknown tokens.
        all_mass = (
            train_tokens
            + len(counts)
            - FIRST_WORD_ID
            + (train_tokens > 0)
            + self.rare_words.count
            + 1
        )

        text = clean_text(text_column)
        keyed_docs = docs.select(
            row_key(id_column, text).alias("key"), text.alias("text")
        )
        with releasing_shuffles(docs.sparkSession):
            ngram_scores = materialize_to_parquet(
                self._ask_shards(keyed_docs, all_mass), "answers"
            )
        summary_schema = (
            "n_tokens long, n_known long, log_counts double, rare array<long>"
        )
        summaries = add_computed_columns(
            keyed_docs,
            col("text"),
            lambda batch: _summarise_texts(broadcast_lexicon.value, batch),
            summary_schema,
        )
        summaries = materialize_to_parquet(summaries.drop("text"), "tokens")

        rare_counts = skew_join(
            summaries.select("key", explode("rare").alias("word")),
            self.rare_words,
            ["word"],
        )
        rare_scores = rare_counts.selectExpr(
            "key",
            "1L AS n_known",
            "log10(count + 1) AS log_counts",
            "log_counts AS score",
        )
        text_stats = summaries.withColumn("rows", lit(1))
        partial_scores = (
            text_stats.drop("rare")
            .unionByName(rare_scores, True)
            .unionByName(ngram_scores, True)
        )
        totals = partial_scores.groupBy("key").agg(
            F.sum("rows").alias("rows"),
            expr("sum(n_tokens) div sum(rows) AS n_tokens"),
            expr("sum(n_known) div sum(rows) AS n_known"),
            *(
                (_deterministic_sum(name) / F.sum("rows")).alias(name)
                for name in ("log_counts", "score")
            ),
        )
        with releasing_shuffles(docs.sparkSession):
            totals = materialize_to_parquet(totals, "scores")
        return replicate_rows(totals, "rows").select(
            col("key.id").alias(id_column),
            "n_tokens",
            "n_known",
            lit(train_tokens).cast("long").alias("train_tokens"),
            (col("log_counts") - col("n_tokens") * math.log10(all_mass)).alias(
                "base_score"
            ),
            "score",
            expr("pow(10, -score / n_tokens) AS perplexity"),
        )

    def _ask_shards(self, keyed_docs: DataFrame, all_mass: int) -> DataFrame:
        """Score each ``key``'s n-grams, using one request and one response per shard for each batch of texts."""
        key_type = keyed_docs.schema["key"].dataType.simpleString()
        routed_blocks = map_batches(
            keyed_docs,
            partial(_route_ngrams, self.lexicon),
            f"{_BLOCK_SCHEMA}, sender long, keys array<{key_type}>",
        )
        # Any task can memory-map a shard, so requests for a hot shard can be split across tasks.
        requests = routed_blocks.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        score_ngrams = partial(_score_ngrams, self.lexicon, self.folder, all_mass)
        responses = map_batches(
            requests,
            score_ngrams,
            f"sender long, keys array<{key_type}>, scores array<float>",
        )
        partitioned_responses = responses.hint(
            "rebalance", "sender"
        ).sortWithinPartitions("sender")
        return map_batches(
            partitioned_responses, _sum_shard_scores, f"key {key_type}, score double"
        )


def _deterministic_sum(column_name: str) -> Column:
    """Sum values rounded to multiples of 2 ** -32, so the result does not depend on row order."""
    return F.sum(rint(col(column_name) * 2.0**32)) / 2.0**32


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_bounds(batch["text"])
    )


def _trie_path(folder: str, order: int, shard: int) -> str:
    return filesystem.join_path(folder, f"order-{order}", f"shard-{shard:08d}.trie")


def _counts_path(folder: str, shard: int) -> str:
    return filesystem.join_path(folder, "order-1", f"shard-{shard:08d}.counts")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by word hash. End-of-text markers are counted under a null key."""
    for batch in _slice_batches(batches):
        words, hashes = lowercase_and_hash_words(batch["text"])
        yield pa.record_batch({"word": hashes, "count": np.bincount(words.codes)})
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "count": [len(batch)]})


def _build_count_blocks(lexicon: Lexicon, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys, counts = sum_counts_by_key(keys)
    shards, grouped_indices, bounds = lexicon.by_shard(keys)
    if len(shards):
        yield pa.record_batch(
            {
                "shard": shards,
                "block": pack_blocks(
                    keys.take(grouped_indices, axis=0), counts[grouped_indices], bounds
                ),
            }
        )


def _count_ngrams(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        yield from _build_count_blocks(
            shared.value, shared.value.ngrams(batch["text"])[0]
        )


def _drain_buffer(buffer: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the buffered keys and counts, then clear the buffer to free memory."""
    concatenated = list(map(np.concatenate, zip(*buffer)))
    buffer.clear()
    return concatenated


def _merge_counts(
    shard_batches: Iterator[pa.RecordBatch], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate a shard's blocks incrementally, so memory scales with its number of distinct n-grams."""
    buffer = []
    n_buffered = 0
    limit = _NGRAMS_PER_PASS
    for batch in shard_batches:
        buffer.append(unpack_blocks(batch["block"], order))
        if (n_buffered := n_buffered + len(buffer[-1][0])) > 2 * limit:
            buffer = [sum_counts_by_key(*_drain_buffer(buffer))]
            n_buffered = limit = len(buffer[0][0])
    return sum_counts_by_key(*_drain_buffer(buffer))


def _merge_blocks(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in group_by_shard(batches):
        keys, counts = _merge_counts(shard_batches, order)
        yield pa.record_batch(
            {
                "shard": [shard],
                "block": pack_blocks(keys, counts, np.array([0, len(keys)])),
            }
        )


def _preaggregate_skewed_shards(
    blocks: DataFrame, lexicon: Lexicon, order: int
) -> DataFrame:
    """Repeatedly salt and pre-aggregate the blocks of skewed shards until each shard fits in one task.

    A very frequent context receives counts from every batch. No context is more frequent than the most
    frequent word, so shard sizes only need measuring if that word alone could overload a shard.
    """
    if lexicon.counts.max() <= _SHARD_SKEW_FACTOR * lexicon.shard_tokens:
        return blocks
    max_shard_bytes = _SHARD_SKEW_FACTOR * lexicon.shard_tokens * _BYTES_PER_COUNT
    n_salts = expr(
        f"ceil(least(sum(length(block)) / {max_shard_bytes}, count(*) / {_SHARD_SKEW_FACTOR})) AS salts"
    )
    blocks = materialize_to_parquet(blocks, "counts")
    skewed_shards = pin(blocks.groupBy("shard").agg(n_salts).where("salts > 1"))
    if skewed_shards.count == 0:
        return blocks
    salted_blocks = skew_join(
        blocks.withColumn("place", monotonically_increasing_id()),
        skewed_shards,
        ["shard"],
    )
    partitioned_blocks = salted_blocks.repartition(
        "shard", pmod(xxhash64("place"), "salts")
    ).sortWithinPartitions("shard")
    merged_blocks = _preaggregate_skewed_shards(
        map_batches(partitioned_blocks, partial(_merge_blocks, order), _BLOCK_SCHEMA),
        lexicon,
        order,
    )
    return skew_join(blocks, skewed_shards, ["shard"], "left_anti").union(merged_blocks)


def _build_tries(
    shared: Broadcast,
    folder: str,
    order: int,
    discount: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each shard's trie and yield the continuation counts for the next lower order.

    For bigrams, yield the rare words they predict instead, since the lexicon has no counts for those words.
    """
    for shard, shard_batches in group_by_shard(batches):
        keys = _write_shard(
            _trie_path(folder, order, shard),
            discount,
            *_merge_counts(shard_batches, order),
        )
        if order > 2:
            keys = to_lower_order(keys)
            yield from _build_count_blocks(shared.value, keys)
        else:
            rare_hashes = np.unique(keys[keys[:, -1] >= MIN_WORD_HASH, -1]).view(
                np.int64
            )
            yield pa.record_batch(
                {"shard": np.full(len(rare_hashes), shard), "word": rare_hashes}
            )
        del keys


def _write_shard(
    path: str, discount: float, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Write a trie of discounted probabilities and backoff weights, and return the n-gram keys."""
    context_bounds = prefix_bounds(keys, keys.shape[1] - 1)
    totals = sum_runs(counts, context_bounds)
    n_successors = np.diff(context_bounds)
    with storage.create_file(path) as file:
        write_trie(
            file,
            keys,
            (counts - discount) / np.repeat(totals, n_successors),
            discount * n_successors / totals,
        )
    return keys


def _write_counts(folder: str, table: pa.Table) -> pa.Table:
    """Write the counts of the rare words predicted by a shard's bigrams, sorted by word hash."""
    counts = table["count"].to_numpy()[
        np.argsort(table["word"].to_numpy().view(np.uint64))
    ]
    with storage.create_file(_counts_path(folder, table["shard"][0].as_py())) as file:
        file.write(zstandard.compress(counts.astype("<i8").tobytes()))
    return table.select(["shard"])[:1]


def _summarise_texts(lexicon: Lexicon, texts: pa.Array) -> dict:
    """Return each text's lexicon-based token statistics and the hashes of its words that are not in the lexicon."""
    words, hashes = lowercase_and_hash_words(texts)
    ids = lexicon.ids_of(hashes)
    n_end_markers = lexicon.counts[BOUNDARY]
    n_rare = words.total(ids == RARE)
    rare_hashes = hashes[words.codes[(ids == RARE)[words.codes]]]
    return {
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_rare + (n_end_markers > 0),
        "log_counts": words.total(np.log10(lexicon.counts[ids] + 1) * (ids != RARE))
        + np.log10(n_end_markers + 1),
        "rare": pa.ListArray.from_arrays(lengths_to_offsets(n_rare), rare_hashes),
    }


def _route_ngrams(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack n-grams into per-shard blocks with their texts' ``keys``, flagging each text's first n-gram in a block."""
    for batch in _slice_batches(batches):
        ngrams, text_indices = shared.value.ngrams(batch["text"])
        shards, grouped_indices, bounds = shared.value.by_shard(ngrams)
        text_indices = text_indices[grouped_indices]
        is_text_start = np.diff(text_indices, prepend=-1) != 0
        is_text_start[bounds[:-1]] = True
        keys = pa.ListArray.from_arrays(
            lengths_to_offsets(is_text_start)[bounds],
            batch["key"].take(text_indices[is_text_start]),
        )
        blocks = pack_blocks(
            ngrams.take(grouped_indices, axis=0), is_text_start, bounds
        )
        sender_ids = np.full(len(shards), ngrams.view(np.int64).sum())
        yield pa.record_batch(
            {"shard": shards, "block": blocks, "sender": sender_ids, "keys": keys}
        )


def _score_ngrams(
    shared: Broadcast, folder: str, all_mass: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the total log10 probability of each text's n-grams, per shard."""
    for _, shard_batches in group_by_shard(batches):
        while lookup_batch := list(
            _unpack_lookup_batch(shard_batches, shared.value.order)
        ):
            request_batches, ngrams, is_text_start = zip(*lookup_batch)
            probabilities = _interpolate(
                shared.value, folder, np.concatenate(ngrams), all_mass
            )
            scores = np.add.reduceat(
                np.log10(probabilities), np.flatnonzero(np.concatenate(is_text_start))
            )
            requests = pa.concat_batches(request_batches)
            bounds = lengths_to_offsets(requests["keys"].value_lengths().to_numpy())
            yield requests.append_column(
                "scores", pa.ListArray.from_arrays(bounds, scores.astype(np.float32))
            )


def _unpack_lookup_batch(
    shard_batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Unpack blocks until there are enough n-grams for one lookup pass."""
    n_unpacked = 0
    for batch in shard_batches:
        ngrams, is_text_start = unpack_blocks(batch["block"], order)
        yield batch.select(["sender", "keys"]), ngrams, is_text_start
        if (n_unpacked := n_unpacked + len(ngrams)) >= _NGRAMS_PER_PASS:
            return


def _sum_shard_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the shard scores by text within each batch. Scores carry their text's key, so any batching is valid."""
    for batch in batches:
        keys = batch["keys"].flatten()
        scores = pa.Table.from_struct_array(keys).append_column(
            "score", batch["scores"].flatten()
        )
        for sums in (
            scores.group_by(keys.type.names, use_threads=False)
            .aggregate([("score", "sum")])
            .to_batches()
        ):
            yield pa.record_batch(
                {
                    "key": sums.select(keys.type.names).to_struct_array(),
                    "score": sums["score_sum"],
                }
            )


def _interpolate(
    lexicon: Lexicon, folder: str, keys: np.ndarray, all_mass: int
) -> np.ndarray:
    """Return each n-gram's probability as a sum over orders, weighted by the backoffs of the longer contexts.

    A rare word's probability is divided by its count plus one; the later join with the word counts restores
    that factor. A shard therefore only needs counts for the words that its own bigrams predict.
    """
    sort_indices = np.argsort(compute_sort_keys(keys))
    keys = keys.take(sort_indices, axis=0)
    probabilities = np.zeros(len(keys))
    weights = np.ones(len(keys))
    is_hash = keys[:, -1] >= MIN_WORD_HASH
    unigram_probs = (
        np.where(is_hash, 1, lexicon.counts[np.where(is_hash, RARE, keys[:, -1])] + 1)
        / all_mass
    )
    for order in range(lexicon.order, 1, -1):
        shards, grouped_indices, bounds = lexicon.by_shard(keys)
        for shard, indices in zip(shards, np.split(grouped_indices, bounds[1:-1])):
            if order < lexicon.order:
                indices = indices[
                    np.argsort(compute_sort_keys(keys.take(indices, axis=0)))
                ]
            trie = Trie(storage.map_file(_trie_path(folder, order, shard)))
            discounted_probs, backoffs = trie.look_up(keys.take(indices, axis=0))
            probabilities[indices] += weights[indices] * discounted_probs
            weights[indices] *= backoffs
            if order == 2 and len(
                rare_matches := indices[is_hash[indices] & (discounted_probs > 0)]
            ):
                counts = np.frombuffer(
                    zstandard.decompress(storage.map_file(_counts_path(folder, shard))),
                    "<i8",
                )
                probabilities[rare_matches] /= (
                    counts[
                        np.searchsorted(trie.predicted_hashes, keys[rare_matches, -1])
                    ]
                    + 1
                )
        keys = to_lower_order(keys)
    probabilities[sort_indices] = probabilities + weights * unigram_probs
    return probabilities
