"""Score documents with Katz backoff against n-gram tables too large to fit in a single task.

Each token starts as a query for the probability of its longest n-gram. Frequent entries are
broadcast and resolved map-side; the remaining queries are shuffled to the shard of their n-gram. A
missing n-gram produces two queries that are one token shorter: the backoff weight of its history
and the probability of its suffix. A document's score is the sum of all lookup results. The
recursion takes one shuffle per n-gram length, and hot keys are never shuffled because they are
resolved from the broadcast.

A query is a record ``(doc_id, is_backoff, tokens...)``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10, octet_length, when

from gatebook.llm.arrays import Batches, slice_batches
from gatebook.llm.frames import select_id_and_text, deduplicate_by_id, store
from gatebook.llm.katz.model import (
    BACKOFF,
    END,
    FIRST_HASHED,
    PROBABILITY,
    KatzModel,
    hash_ngrams,
    build_ngrams,
    collect_ranked_words,
    get_token_columns,
    hash_words,
)
from gatebook.llm.parcels import (
    BLOCK_SCHEMA,
    read_all_records,
    blocks_to_table,
    apply_per_shard,
    iter_records,
    post,
    compute_shard_count,
)
from gatebook.llm.words import TokenizedTexts

_QUESTIONS = "questions"
_ENTRIES = "entries"
_ANSWERS = "answers"
_BYTES_PER_TOKEN = 6
_ENTRIES_PER_BATCH = 300_000


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score each document in ``docs (doc_id, text)`` with the language model.

    Returns ``(doc_id, n_tokens, n_known, base_score, score, perplexity)``. ``score`` is the log10
    probability of the words and the end token. ``n_known`` counts the tokens seen in training.
    ``base_score`` is the log10 probability under a unigram model with add-0.5 smoothing, a baseline
    for measuring the benefit of context.

    A null or blank text contains only the end token. Rows with a null id are dropped, and duplicate
    ids are deduplicated by keeping the maximum text. Other columns are ignored. Empty input returns
    no rows.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    ranked = model.spark.sparkContext.broadcast(
        collect_ranked_words(model.vocabulary())
    )
    scores = store(_compute_backoff_scores(docs, model, ranked), "scores")
    scores = _compute_unigram_scores(docs, model, ranked).join(scores, "doc_id")
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _compute_backoff_scores(
    docs: DataFrame, model: KatzModel, ranked: Broadcast
) -> DataFrame:
    text_bytes, n_docs = docs.agg(F.sum(octet_length("text")), F.count("*")).first()
    estimated_tokens = (text_bytes or 0) // _BYTES_PER_TOKEN + n_docs
    frequent, rare = [], {}
    for length, min_count in enumerate(model.frequent_from, start=1):
        entries = _load_model_entries(model, length)
        frequent.append(
            entries.where(col("count") >= min_count).drop("count").toArrow()
        )
        rare[length] = entries.where(col("count") < min_count).drop("count")

    scorer = _BackoffScorer(
        ranked,
        model.spark.sparkContext.broadcast(
            _concat_keys_and_values(map(_entries_to_records, frequent))
        ),
        model.unknown,
        compute_shard_count(model.spark, max(estimated_tokens, model.tokens)),
    )
    blocks = docs.mapInArrow(partial(scorer.begin, order=model.order), BLOCK_SCHEMA)
    for length in range(model.order, 0, -1):
        blocks = blocks.union(
            rare[length].mapInArrow(scorer.post_entries, BLOCK_SCHEMA)
        )
        blocks = apply_per_shard(
            blocks, scorer.shards, partial(scorer.step, length=length)
        )
    return apply_per_shard(
        blocks, scorer.shards, _sum_shard_scores, "doc_id long, score double"
    )


def _load_model_entries(model: KatzModel, length: int) -> DataFrame:
    """Return ``(is_backoff, tokens..., value, count)`` for all model entries of this length."""
    kinds = [PROBABILITY, BACKOFF] if length < model.order else [PROBABILITY]
    columns = [*get_token_columns(length), "value", "count"]
    tables = (
        model.table(length, kind).select(
            lit(kind == BACKOFF).alias("is_backoff"), *columns
        )
        for kind in kinds
    )
    return reduce(DataFrame.union, tables)


def _entries_to_records(entries: pa.Table) -> np.ndarray:
    *key_fields, values = (column.to_numpy() for column in entries.columns)
    return np.stack([*key_fields, values.view(np.int64)])


def _concat_keys_and_values(
    chunks: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.empty(0, np.uint64)]
    values = [np.empty(0)]
    for records in chunks:
        keys.append(hash_ngrams(records[:-1]))
        values.append(records[-1].view(np.float64).copy())
    return np.concatenate(keys), np.concatenate(values)


class _LookupTable:
    """In-memory index of model values by hashed key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._keys, self._values = pd.Index(keys), values
        if not self._keys.is_unique:
            is_first = ~self._keys.duplicated()
            self._keys = self._keys[is_first]
            self._values = values[is_first]

    def answer(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched values summed by document, and the unmatched queries."""
        indices = self._keys.get_indexer(hash_ngrams(queries[1:]))
        found = indices >= 0
        scores = _sum_by_document(queries[0, found], self._values[indices[found]])
        return scores, queries.compress(~found, axis=1)


def _sum_by_document(doc_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return ``(doc_id, sum)`` records, with each float64 sum reinterpreted as int64."""
    codes, doc_ids = pd.factorize(doc_ids)
    return np.stack(
        [doc_ids, np.bincount(codes, values).astype(np.float64).view(np.int64)]
    )


def _merge_partial_scores(partial_scores: list[np.ndarray]) -> np.ndarray:
    doc_ids, sums = np.hstack(partial_scores)
    return _sum_by_document(doc_ids, sums.view(np.float64))


@dataclass(frozen=True)
class _BackoffScorer:
    """Executor-side steps of the backoff recursion. Each step transforms the rows of one task."""

    ranked: Broadcast
    frequent: Broadcast
    unknown: float
    shards: int

    def begin(self, batches: Batches, order: int) -> Batches:
        rank_index = pd.Index(self.ranked.value[0])
        frequent_lookup = _LookupTable(*self.frequent.value)
        for docs in slice_batches(batches, size=2**22):
            scores, queries = frequent_lookup.answer(
                _build_initial_queries(docs, rank_index, order)
            )
            yield self._post(_ANSWERS, scores, scores[:1])
            yield self._post(_QUESTIONS, queries, queries[1:])

    def post_entries(self, batches: Batches) -> Batches:
        for entries in _coalesce_batches(batches, _ENTRIES_PER_BATCH):
            records = _entries_to_records(entries)
            yield self._post(_ENTRIES, records, records[:-1])

    def step(self, shard: pa.Table, length: int) -> pa.Table:
        shard_lookup = _LookupTable(
            *_concat_keys_and_values(iter_records(shard, _ENTRIES))
        )
        frequent_lookup = _LookupTable(*self.frequent.value) if length > 1 else None
        scores = [read_all_records(shard, _ANSWERS, 2)]
        query_blocks = []
        for queries in iter_records(shard, _QUESTIONS):
            matched_scores, unmatched = shard_lookup.answer(queries)
            # An unseen history has backoff weight 1, so it adds nothing to the log score.
            unseen = unmatched.compress(unmatched[1] == 0, axis=1)
            if frequent_lookup:
                backoff_scores, queries = frequent_lookup.answer(
                    _build_backoff_queries(unseen)
                )
                query_blocks.append(self._post(_QUESTIONS, queries, queries[1:]))
            else:
                backoff_scores = _sum_by_document(
                    unseen[0], np.full(unseen.shape[1], self.unknown)
                )
            scores += [matched_scores, backoff_scores]
        scores = _merge_partial_scores(scores)
        return blocks_to_table(
            [*query_blocks, self._post(_ANSWERS, scores, scores[:1])]
        )

    def _post(
        self, kind: str, records: np.ndarray, shard_keys: np.ndarray
    ) -> pa.RecordBatch:
        return post(kind, records, hash_ngrams(shard_keys) % np.uint64(self.shards))


def _build_initial_queries(
    docs: pa.RecordBatch, ranked: pd.Index, order: int
) -> np.ndarray:
    words = TokenizedTexts(docs["text"])
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), words.counts + 1)
    return np.vstack(
        [doc_ids, np.zeros_like(doc_ids), build_ngrams(words, ranked, order)]
    )


def _build_backoff_queries(unseen: np.ndarray) -> np.ndarray:
    doc_ids, tokens = unseen[0], unseen[2:]
    weight_queries = np.vstack([doc_ids, np.ones_like(doc_ids), tokens[:-1]])
    return np.hstack(
        [weight_queries, np.vstack([doc_ids, np.zeros_like(doc_ids), tokens[1:]])]
    )


def _sum_shard_scores(shard: pa.Table) -> pa.Table:
    doc_ids, sums = _merge_partial_scores([read_all_records(shard, _ANSWERS, 2)])
    return pa.table({"doc_id": doc_ids, "score": sums.view(np.float64)})


def _coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compute_unigram_scores(
    docs: DataFrame, model: KatzModel, ranked: Broadcast
) -> DataFrame:
    """Compute baseline scores, looking up ranked words map-side and the rest by vocabulary join."""
    vocabulary = model.vocabulary()
    end_count = (
        vocabulary.where(col("token") == END).agg(F.sum("count")).first()[0] or 0
    )
    schema = "doc_id long, token long, n_tokens long, n_known long, log_counts double"
    partials = docs.mapInArrow(
        partial(_compute_unigram_partials, ranked=ranked, ends=end_count), schema
    )
    rare = vocabulary.where(col("token") >= FIRST_HASHED).select("token", "count")
    count = coalesce("count", lit(0))
    n_tokens = col("n_tokens")
    n_known = coalesce("n_known", when(count > 0, n_tokens), lit(0))
    log_counts = coalesce("log_counts", n_tokens * log10(count + 0.5))
    log_total = log10(lit(model.tokens + 0.5 * (model.types + 1)))
    by_document = partials.join(rare, "token", "left").groupBy("doc_id")
    return by_document.agg(
        F.sum(n_tokens).alias("n_tokens"),
        F.sum(n_known).alias("n_known"),
        F.sum(log_counts - n_tokens * log_total).alias("base_score"),
    )


def _compute_unigram_partials(
    batches: Batches, ranked: Broadcast, ends: int
) -> Batches:
    """Yield one pre-aggregated row per document, plus one row per distinct unranked word in it.

    The pre-aggregated row covers the end token and the ranked words. Its join key is a negative
    token derived from the document id, so it matches nothing and does not cause skew.
    """
    hashes, counts = ranked.value
    rank_index = pd.Index(hashes)
    log_counts = np.append(np.log10(counts + 0.5), 0)
    for docs in slice_batches(batches):
        words = TokenizedTexts(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        tokens = hash_words(words)
        ranks = rank_index.get_indexer(tokens)
        n_ranked = words.per_text(ranks >= 0)
        aggregated = pa.record_batch(
            {
                "doc_id": doc_ids,
                "token": np.where(doc_ids < 0, doc_ids, ~doc_ids),
                "n_tokens": n_ranked + 1,
                "n_known": n_ranked + (ends > 0),
                "log_counts": words.per_text(log_counts[ranks]) + np.log10(ends + 0.5),
            }
        )
        unranked = np.flatnonzero(ranks < 0)
        unranked = pa.table(
            {"doc_id": doc_ids[words.text_of(unranked)], "token": tokens[unranked]}
        )
        unranked = unranked.group_by(unranked.column_names, use_threads=False)
        unranked = unranked.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "n_tokens"}
        )
        combined = pa.concat_tables(
            [pa.table(aggregated), unranked], promote_options="default"
        )
        yield from combined.to_batches()
