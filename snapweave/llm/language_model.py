"""Train a language model on the corpus and score texts with it.

A text is tokenized into ASCII-lowercased words plus an end-of-text token. The *base* model is the
smoothed unigram distribution over all training words, and a log-bilinear network conditions it on
the context. Every word that repeats in training gets its own embeddings, with no vocabulary limit.
The most frequent words form the *head*, which is bounded in size and broadcast to every task. The
rest form the *tail*, a table accessed by join. The head treats tail words as a single rare token,
whose probability they share with unseen words, so scores are normalized over the full vocabulary.

Training uses every token. The corpus is split into shards, each shard trains a replica of the head
rows it needs, and each row is averaged over its replicas. This runs in rounds of increasing size.
The tail is then fitted against the trained head.

Training and scoring both use *encoded* texts: token ids for the head and packets for the tail.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm.documents import (
    join_annotations,
    partition_by_group,
    distribute_texts,
    document_key,
)
from snapweave.llm.log_bilinear import END, MAX_CONTEXT, STORED, LogBilinear, sum_rows
from snapweave.llm.packed_ids import pack_ids, unpack_ids
from snapweave.llm.tail_words import (
    PACKETS,
    RARE,
    SMOOTHING,
    ModelTail,
    fit_tail,
    build_packets,
    compute_tail_scores,
)
from snapweave.llm.words import (
    CHUNK_BYTES,
    MAX_VOCAB_WORD_LENGTH,
    Words,
    count_words,
    map_texts,
    sizes_to_offsets,
    release_memory,
    split_words,
    struct_array,
    text_slices,
    utf8_bytes,
)
from snapweave.operators.combine import union_all
from snapweave.scratch import MaterializedResult, discard, materialize

# With the default dimensions, a head of this many words takes at most 38 MB.
NETWORK_WORDS = 1 << 18

# Head words get consecutive token ids starting from this one.
_FIRST_WORD = RARE + 1

# Approximate cost of processing one tail word occurrence, measured in shard tokens.
_TAIL_COST = 4

# Each round trains on this many times as many shards as all previous rounds combined.
_WAVE_GROWTH = 6

# Weight rows are partitioned into independently averaged blocks, with _BLOCKS blocks for every
# _COPIES_PER_AVERAGE replicas.
_BLOCKS = 64
_COPIES_PER_AVERAGE = 32

# Each lookup rehashes the head vocabulary, so use larger chunks to amortize the cost.
_LOOKUP_BYTES = 6 * CHUNK_BYTES

# Approximate size of the packed ids for _LOOKUP_BYTES of text.
_SCORING_BYTES = 3 * CHUNK_BYTES

# Serial numbers start at 0 for training texts and at this offset for all other texts.
_FIRST_OTHER_SERIAL = -(2**62)

_MEAN_COLUMNS = "rows binary, changes binary"
_COPY_COLUMNS = f"block bigint, shard bigint, tokens bigint, {_MEAN_COLUMNS}"
_HEAD_FIELDS = "n_tokens bigint, n_known bigint, base_score double, lift double"


def _to_vocab_keys(words: pa.Array) -> pa.Array:
    """Replace each long word with a space-prefixed digest, which cannot collide with a word."""
    is_long = pc.greater(pc.binary_length(words), MAX_VOCAB_WORD_LENGTH)
    if not is_long.true_count:
        return words
    digests = [
        hashlib.sha256(word.encode()).hexdigest()
        for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(
        words, is_long, pa.array([f" {d}" for d in digests], words.type)
    )


@dataclass(frozen=True)
class ModelHead:
    """The part of the model broadcast to every task. Its size is bounded for any corpus size.

    ``words`` holds the most frequent words in rank order and ``counts`` their frequencies.
    ``tokens`` and ``distinct`` are the total and distinct token counts of the whole training set,
    including the end-of-text token for each of its ``texts``.
    """

    words: pa.Array
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    context: int
    dimensions: int
    weights: np.ndarray | None = None

    def base_probability(self, count: np.ndarray | int) -> np.ndarray | float:
        """Return the smoothed unigram probability of a token seen ``count`` times in training.

        All unseen tokens share one extra vocabulary entry.
        """
        return (count + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1))

    def network(self) -> LogBilinear:
        known_probs = self.base_probability(np.append(self.texts, self.counts))
        rare_prob = max(1 - known_probs.sum(), self.base_probability(0))
        unigram = np.insert(known_probs, RARE, rare_prob)
        return LogBilinear(unigram, self.context, self.dimensions, self.weights)

    def look_up(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the words, their head indices (-1 if absent), and the ids of all tokens."""
        words = split_words(pc.ascii_lower(texts))
        indices = (
            pc.index_in(_to_vocab_keys(words.values), self.words)
            .fill_null(-1)
            .to_numpy()
        )
        ids = np.where(indices < 0, RARE, indices + _FIRST_WORD)
        return words, indices, np.insert(ids, np.cumsum(words.counts), END)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the fields as a dict so they can be deserialized without this library."""
        return spark.sparkContext.broadcast(vars(self))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with every training word in either the ``head`` or the ``tail``."""

    head: ModelHead
    tail: ModelTail


def _network(sent: Broadcast) -> LogBilinear:
    return ModelHead(**sent.value).network()


def _average_deltas(copies: pa.Table) -> pa.Table:
    """Compute the token-weighted mean delta for each weight row.

    Only replicas that contain the row contribute, so updates to rare words are not diluted.
    """
    copies = copies.sort_by("shard")
    row_bytes, offsets = utf8_bytes(copies["rows"].combine_chunks())
    rows, inverse = np.unique(row_bytes.view(np.uint32), return_inverse=True)
    tokens = np.repeat(copies["tokens"].to_numpy(), np.diff(offsets) // rows.itemsize)
    weights = (tokens / np.bincount(inverse, tokens)[inverse]).astype(np.float32)
    deltas = utf8_bytes(copies["changes"].combine_chunks())[0].view(STORED)
    mean = sum_rows(
        inverse, deltas.reshape(len(inverse), -1) * weights[:, None], len(rows)
    )
    return pa.table(
        {"rows": [rows.tobytes()], "changes": [mean.astype(STORED).tobytes()]}
    )


def _train_round(head: ModelHead, encoded: DataFrame, shards: range) -> None:
    """Train one replica per shard and add the mean deltas to the head's weights in place."""
    head_bc = replace(head, words=pa.array([], pa.string())).broadcast(
        encoded.sparkSession
    )
    n_blocks = _BLOCKS * math.ceil(len(shards) / _COPIES_PER_AVERAGE)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["group"][0].as_py()
        ids = unpack_ids(shard.sort_by("draw")["ids"].combine_chunks())
        rows, deltas = _network(head_bc).changes(ids, np.random.default_rng(shard_id))
        order = np.argsort(rows % n_blocks, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(rows[order] % n_blocks)) + 1)
        release_memory()
        return pa.table(
            {
                "block": [rows[part[0]] % n_blocks for part in parts],
                "shard": [shard_id] * len(parts),
                "tokens": [len(ids)] * len(parts),
                "rows": [rows[part].astype(np.uint32).tobytes() for part in parts],
                "changes": [deltas[part].astype(STORED).tobytes() for part in parts],
            }
        )

    updates = partition_by_group(encoded, len(shards)).applyInArrow(
        train_shard, _COPY_COLUMNS
    )
    if len(shards) > 1:
        updates = updates.groupBy("block").applyInArrow(_average_deltas, _MEAN_COLUMNS)
    mean_deltas = materialize(updates.select("rows", "changes"))
    head_bc.destroy()
    weights = head.weights.reshape(-1, head.dimensions + 1)
    for block in mean_deltas.rows.toLocalIterator():
        rows = np.frombuffer(block.rows, np.uint32)
        weights[rows] += np.frombuffer(block.changes, STORED).reshape(len(rows), -1)
    mean_deltas.discard()


def _encode_texts(
    texts: DataFrame, sent: Broadcast, n_blocks: int, first_serial: int = 0
) -> DataFrame:
    """Encode ``doc_id`` and ``text`` as a ``key``, head token ``ids`` and tail ``packets``.

    Tail word occurrences are numerous, so they use a compact ``serial`` instead of the full key.
    """

    def encode(chunk: pa.Array, serials: pa.Array) -> pa.Array:
        head = ModelHead(**sent.value)
        words, indices, ids = head.look_up(chunk)
        packets = build_packets(
            words, indices < 0, ids, head.context, n_blocks, serials.to_numpy()
        )
        return struct_array(ids=pack_ids(ids, words.counts + 1), packets=packets)

    schema = f"ids binary, packets {PACKETS}"
    encoded_col = map_texts(encode, schema, F.col("serial"), chunk_bytes=_LOOKUP_BYTES)
    serial = F.monotonically_increasing_id() + first_serial
    with_keys = texts.withColumns({"key": document_key(), "serial": serial})
    passthrough_cols = with_keys.drop("doc_id", "text").columns
    return with_keys.withColumn("coded", encoded_col).select(
        *passthrough_cols, "coded.*"
    )


def _train_head(
    head: ModelHead, documents: DataFrame, shard_tokens: int, n_blocks: int
) -> tuple[ModelHead, MaterializedResult]:
    """Train the head and return it with the documents encoded for ``n_blocks`` tail blocks."""
    head_bc = head.broadcast(documents.sparkSession)
    n_shards = max(1, math.ceil(head.tokens / shard_tokens))
    rounds = [range(1)]
    while (start := rounds[-1].stop) < n_shards:
        rounds.append(range(start, min(start * (1 + _WAVE_GROWTH), n_shards)))
    round_id = (
        sum((F.col("group") >= shards.start).cast("int") for shards in rounds) - 1
    )
    sharded = distribute_texts(documents, n_shards)
    encoded = materialize(
        _encode_texts(sharded, head_bc, n_blocks).withColumn("wave", round_id), ["wave"]
    )
    head_bc.destroy()
    head = replace(head, weights=head.network().weights)
    release_memory()
    for index, shards in enumerate(rounds):
        _train_round(head, encoded.rows.where(F.col("wave") == index), shards)
    return head, encoded


def _get_top_words(counts: DataFrame, most: int, min_count: int) -> pa.Table:
    """Return vocabulary keys and counts for up to ``most`` words, by descending frequency.

    A frequency cutoff is computed first to avoid sorting words that are too rare to qualify.
    """
    histogram = (
        counts.where(F.col("count") >= min_count)
        .groupBy("count")
        .agg(F.count("*").alias("n"))
    )
    top_bins = histogram.orderBy(F.desc("count")).limit(most).toArrow()
    within_limit = sizes_to_offsets(top_bins["n"].to_numpy())[:-1] < most
    cutoff = min(top_bins["count"].filter(within_limit).to_pylist(), default=min_count)
    ranked = (
        counts.where(F.col("count") >= cutoff)
        .orderBy(F.desc("count"), "word")
        .limit(most)
    )
    return ranked.select(_vocab_key_column().alias("word"), "count").toArrow()


def _vocab_key_column() -> Column:
    is_long = F.octet_length("word") > MAX_VOCAB_WORD_LENGTH
    return F.when(is_long, F.concat(F.lit(" "), F.sha2("word", 256))).otherwise(
        F.col("word")
    )


def _fit_and_encode(
    documents: DataFrame,
    *,
    context: int = 2,
    dimensions: int = 15,
    min_count: int = 2,
    network_words: int = NETWORK_WORDS,
    shard_tokens: int = 1 << 21,
) -> tuple[LanguageModel, MaterializedResult]:
    """Fit the model and return it with the encoded training documents."""
    if dimensions < 1 or not 1 <= context <= MAX_CONTEXT:
        raise ValueError(
            f"need positive dimensions and a context from 1 to {MAX_CONTEXT}"
        )
    if network_words < 0:
        raise ValueError("network_words must not be negative")
    spark = documents.sparkSession
    word_counts = count_words(documents, F.lit(None)).drop("group")
    counts = materialize(word_counts, words=F.sum("count"))
    top_words = _get_top_words(counts.rows, network_words, min_count)
    n_texts = documents.count()
    head = ModelHead(
        words=top_words["word"].combine_chunks(),
        counts=top_words["count"].to_numpy(),
        texts=n_texts,
        tokens=(counts.figures["words"] or 0) + n_texts,
        distinct=counts.count + (n_texts > 0),
        context=context,
        dimensions=dimensions,
    )
    block_tokens = math.ceil(shard_tokens / _TAIL_COST)
    n_blocks = max(
        1, math.ceil((head.tokens - n_texts - head.counts.sum()) / block_tokens)
    )
    head, encoded = _train_head(head, documents, shard_tokens, n_blocks)

    head_vocab = F.broadcast(spark.createDataFrame(pa.table({"listed": head.words})))
    tail_counts = counts.rows.join(
        head_vocab, _vocab_key_column() == F.col("listed"), "left_anti"
    )
    head_bc = head.broadcast(spark)
    untrained_tail = ModelTail(tail_counts, n_blocks, block_tokens)
    tail = fit_tail(untrained_tail, encoded.rows, partial(_network, head_bc), min_count)
    head_bc.destroy()
    counts.discard()
    return LanguageModel(head, tail), encoded


def _compute_head_scores(packed: pa.Array, head: ModelHead) -> pa.Array:
    """Score each text's packed token ids using only the head.

    Tail words are treated as unseen, and the tokens immediately after them get no context lift.
    """
    ids = unpack_ids(packed)
    offsets = np.append(0, np.flatnonzero(ids == END) + 1)
    counts = np.insert(np.append(head.texts, head.counts), RARE, 0)
    sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
    return struct_array(
        n_tokens=np.diff(offsets),
        n_known=sum_per_text((counts > 0).take(ids), dtype=np.int64),
        base_score=sum_per_text(np.log10(head.base_probability(counts)).take(ids)),
        lift=sum_per_text(head.network().log_lifts(ids, RARE)) / math.log(10),
    )


def _score_documents(
    documents: DataFrame,
    model: LanguageModel,
    unencoded: DataFrame,
    *known: MaterializedResult,
) -> DataFrame:
    """Score ``documents``. Each must be in ``unencoded`` or pre-encoded in a ``known`` table."""
    head_bc = model.head.broadcast(documents.sparkSession)

    @F.arrow_udf(_HEAD_FIELDS)
    def head_scores_udf(packed: pa.Array) -> pa.Array:
        head = ModelHead(**head_bc.value)
        scores = [
            _compute_head_scores(packed[part], head)
            for part in text_slices(packed, _SCORING_BYTES)
        ]
        release_memory()
        return pa.concat_arrays(scores)

    texts = unencoded.select("doc_id", "text")
    newly_encoded = materialize(
        _encode_texts(texts, head_bc, model.tail.blocks, _FIRST_OTHER_SERIAL)
    )
    encoded = union_all(
        table.rows.select(*newly_encoded.rows.columns)
        for table in (*known, newly_encoded)
    )
    with_scores = encoded.withColumn("scores", head_scores_udf("ids"))
    scored = materialize(with_scores.select("key", "serial", "scores.*"))
    corrections = materialize(
        compute_tail_scores(model.tail, encoded, partial(_network, head_bc))
    )
    head_bc.destroy()
    discard(newly_encoded, *known)

    base_score = F.col("base_score") + F.zeroifnull("gain")
    totals = scored.rows.join(corrections.rows, "serial", "left").select(
        "key",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("found")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift") + F.zeroifnull("tail_lift")).alias("score"),
    )
    return join_annotations(
        documents, document_key(), totals.dropDuplicates(["key"]), sized_by=scored
    )


def fit_language_model(documents: DataFrame, **options: int) -> LanguageModel:
    """Train a language model on every token of ``documents``, including duplicate rows.

    The network predicts from ``context`` tokens (default 2). Every word that occurs at least
    ``min_count`` times (default 2) gets embeddings of size ``dimensions`` (default 15). The
    ``network_words`` most frequent of these are broadcast, with ties broken in code-point order,
    and the rest are accessed by join. Each task trains on about ``shard_tokens`` tokens.

    An empty text contributes its end-of-text token. With no documents, every token has
    probability 1.
    """
    model, encoded = _fit_and_encode(documents, **options)
    encoded.discard()
    return model


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    The scores are the log10 probabilities of the whole text under the base and full models. A null
    or empty text is scored as a single end-of-text token, and long texts are not truncated. All
    input rows and columns are preserved, including duplicate rows.

    Head words are scored map-side; only tail words are shuffled, to join with the tail table.
    """
    return _score_documents(documents, model, documents)


def fit_and_score(
    documents: DataFrame, held_out: Column, **options: int
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the rows where ``held_out`` is false or null, then score all rows.

    Equivalent to ``fit_language_model`` followed by ``score_texts``, but reuses the encoded
    training texts so that each text is encoded only once.
    """
    held_out = held_out.eqNullSafe(True)
    model, encoded = _fit_and_encode(documents.where(~held_out), **options)
    return model, _score_documents(documents, model, documents.where(held_out), encoded)
