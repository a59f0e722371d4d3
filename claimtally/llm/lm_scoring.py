"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the whole corpus.

Each word is masked in turn and predicted from its left and right context. A window network gives the probability
of the word's class, and exact corpus counts give the probability of the word within that class. The most frequent
words each have a dedicated class and the rest are hashed into shared classes, so no word is out of vocabulary. The
counts remain a distributed table that grows with the corpus, and the network is trained on every word.

Each input row produces one output row, so duplicate rows get equal scores and null IDs pass through. A text that is
null or has no words has a log-likelihood of 0 and a null perplexity. Long texts are not truncated. Other columns are
never read, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from claimtally.llm.adam import Adam
from claimtally.llm.batches import map_texts, iter_text_slices
from claimtally.llm.tables import sanitize_text
from claimtally.llm.window_network import (
    N_CLASSES,
    ForwardPass,
    build_contexts,
    init_parameters,
)
from claimtally.llm.words import sizes_to_offsets, split_words
from claimtally.workspace import materialize

BROADCAST_WORDS = 1 << 18

_SHARED_CLASSES = 256
_DEDICATED_CLASSES = N_CLASSES - _SHARED_CLASSES
_TOKEN_BATCH_SIZE = 4096
_LEARNING_RATE = 0.02
# A warm-up round on 1 in N documents gives all tasks a common starting point before they train on the rest.
_WARM_UP_SHARE = 8
# Pseudocount reserved in each shared class for words not seen in the training corpus.
_OOV_PSEUDOCOUNT = 0.5


class LanguageModel(NamedTuple):
    """Word statistics and network parameters learned from a corpus."""

    counts: DataFrame
    """``word`` hash and ``count`` of every distinct word."""
    common: Broadcast
    """A ``(hashes, counts)`` tuple for a bounded number of the most frequent words, by descending count."""
    class_counts: np.ndarray
    parameters: np.ndarray


def _assign_word_classes(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    shared_classes = _DEDICATED_CLASSES + (hashes % np.uint64(_SHARED_CLASSES)).astype(
        np.int64
    )
    return np.where((ranks >= 0) & (ranks < _DEDICATED_CLASSES), ranks, shared_classes)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.concatenate(
                [
                    split_words(text_slice).hashes
                    for text_slice in iter_text_slices([batch["text"]])
                ]
            ).view(np.int64)
            hashes.sort()
            run_starts = np.flatnonzero(
                np.append(len(hashes) > 0, hashes[1:] != hashes[:-1])
            )
            yield pa.record_batch(
                {
                    "word": hashes[run_starts],
                    "count": np.diff(run_starts, append=len(hashes)),
                }
            )

    return (
        texts.mapInArrow(count_per_batch, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _train_round(
    texts: DataFrame,
    common_words: Broadcast,
    initial_parameters: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train on each partition independently, then average the parameters weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(common_words.value[0])
        parameters = initial_parameters.copy()
        n_tokens = 0
        optimizer = Adam({"all": parameters})
        rng = np.random.default_rng(seed)
        for words in map(
            split_words, iter_text_slices(batch["text"] for batch in batches)
        ):
            classes = _assign_word_classes(
                words.hashes, vocab_index.get_indexer(words.hashes)
            )
            context = build_contexts(classes, words.bounds)
            indices = rng.permutation(len(classes))
            for minibatch in (
                np.array_split(indices, len(indices) // _TOKEN_BATCH_SIZE + 1)
                if len(indices)
                else ()
            ):
                prediction = ForwardPass(
                    parameters, context.take(minibatch, axis=1), classes[minibatch]
                )
                optimizer.step(
                    {"all": prediction.gradient()},
                    learning_rate / (1 + optimizer.n_steps / 100) ** 0.5,
                )
            n_tokens += len(classes)
        if n_tokens:
            yield pa.record_batch({"parameters": [parameters], "n_tokens": [n_tokens]})

    results = texts.mapInArrow(
        train_partition, "parameters array<float>, n_tokens bigint"
    )
    values = results.select(
        posexplode("parameters").alias("number", "value"), "n_tokens"
    )
    weighted_mean = F.sum(col("value").cast("double") * col("n_tokens")) / F.sum(
        "n_tokens"
    )
    averaged = (
        values.groupBy("number")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
        .sort_by("number")
    )
    return (
        averaged["mean"].to_numpy().astype(np.float32)
        if len(averaged)
        else initial_parameters
    )


def train(
    docs: DataFrame,
    epochs: int = 1,
    broadcast_words: int = BROADCAST_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Count all words and train the network on all documents using iterative parameter mixing (McDonald et al., 2010).

    ``broadcast_words`` only controls which counts are broadcast and which are fetched with a join. The trained
    weights vary slightly with the input partitioning.
    """
    texts = docs.select(sanitize_text().alias("text"))
    counts = materialize(_count_words(texts))
    top_words = (
        counts.orderBy(desc("count"), "word")
        .limit(max(broadcast_words, _DEDICATED_CLASSES))
        .toArrow()
    )
    hashes = top_words["word"].to_numpy().view(np.uint64)
    top_counts = top_words["count"].to_numpy()
    common_words = docs.sparkSession.sparkContext.broadcast((hashes, top_counts))

    class_counts = np.zeros(N_CLASSES)
    for shared_class, total in (
        counts.groupBy(pmod("word", lit(_SHARED_CLASSES))).agg(F.sum("count")).collect()
    ):
        class_counts[_DEDICATED_CLASSES + shared_class] = total
    dedicated_counts = top_counts[:_DEDICATED_CLASSES]
    class_counts[: len(dedicated_counts)] = dedicated_counts
    np.subtract.at(
        class_counts,
        _assign_word_classes(
            hashes[:_DEDICATED_CLASSES], np.full(len(dedicated_counts), -1)
        ),
        dedicated_counts,
    )

    parameters = init_parameters(class_counts, seed)
    is_warm_up = pmod(xxhash64("text"), lit(_WARM_UP_SHARE)) == 0
    rounds = (
        [texts.where(is_warm_up), texts.where(~is_warm_up), *[texts] * (epochs - 1)]
        if epochs
        else []
    )
    for round_index, round_texts in enumerate(rounds):
        parameters = _train_round(
            round_texts,
            common_words,
            parameters,
            _LEARNING_RATE / max(round_index, 1),
            seed + round_index,
        )
    return LanguageModel(counts, common_words, class_counts, parameters)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the summed conditional ``log_likelihood`` in nats, and ``pseudo_perplexity``."""
    counts, common_words, class_counts, parameters = model

    def make_score_fn() -> Callable[[pa.Array], pa.Array]:
        vocab_index = pd.Index(common_words.value[0])
        log_counts = np.append(np.log(common_words.value[1]), 0)
        dedicated_counts, shared_counts = np.split(class_counts, [_DEDICATED_CLASSES])
        log_class_counts = np.log(
            np.append(np.maximum(dedicated_counts, 1), shared_counts + _OOV_PSEUDOCOUNT)
        )

        def compute_partial_scores(texts: pa.Array) -> pa.Array:
            """Return each text's token count, log-likelihood excluding rare-word count terms, and rare words."""
            words = split_words(texts)
            ranks = vocab_index.get_indexer(words.hashes)
            classes = _assign_word_classes(words.hashes, ranks)
            context = build_contexts(classes, words.bounds)
            log_probs = log_counts[ranks] - log_class_counts[classes]
            for start in range(0, len(classes), _TOKEN_BATCH_SIZE):
                minibatch = slice(start, start + _TOKEN_BATCH_SIZE)
                log_probs[minibatch] += ForwardPass(
                    parameters, context[:, minibatch], classes[minibatch]
                ).log_probabilities()
            n_tokens = np.diff(words.bounds)
            partial_sums = np.bincount(
                np.repeat(np.arange(len(texts)), n_tokens), log_probs, len(texts)
            ).astype(float)
            rare_offsets = sizes_to_offsets(ranks < 0)[words.bounds].astype(np.int32)
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, words.hashes[ranks < 0].view(np.int64)
            )
            return pa.StructArray.from_arrays(
                [n_tokens, partial_sums, rare_words], ["n_tokens", "partial", "rare"]
            )

        return compute_partial_scores

    partial_scores_col = map_texts(
        "text", make_score_fn, "n_tokens bigint, partial double, rare array<bigint>"
    )
    scored = docs.select("doc_id", partial_scores_col.alias("scores"))
    partial_scores = materialize(
        scored.select(monotonically_increasing_id().alias("row"), "doc_id", "scores.*")
    )
    # Each word outside the broadcast vocabulary is a tiny fraction of the corpus, so this join has no hot key.
    rare_counts = partial_scores.select("row", explode("rare").alias("word")).join(
        counts, "word", "left"
    )
    rare_scores = rare_counts.groupBy("row").agg(
        F.sum(log(coalesce("count", lit(_OOV_PSEUDOCOUNT)))).alias("rest")
    )
    log_likelihood = col("partial") + coalesce("rest", lit(0.0))
    return (
        partial_scores.drop("rare")
        .join(rare_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            F.round(log_likelihood, 3).alias("log_likelihood"),
            F.round(exp(try_divide(-log_likelihood, "n_tokens")), 3).alias(
                "pseudo_perplexity"
            ),
        )
    )
