"""Packing: whole documents, full budgets and the least padding."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from ledgerclean.llm import packing
from ledgerclean.llm.packing import choose_bounds, pack_documents
from ledgerclean.llm.token_counts import context_totals, count_tokens, encoding, read_vocabulary


def padding(lengths, counts, bounds) -> int:
    return sum(count * (min(bound for bound in bounds if bound >= length) - length)
               for length, count in zip(lengths, counts))


def test_bounds_need_the_least_padding():
    draw = np.random.default_rng(1)
    for _ in range(30):
        lengths = np.sort(draw.choice(np.arange(1, 60), 9, replace=False))
        counts = draw.integers(1, 50, 9)
        for buckets in (1, 2, 4, 9, 12):
            bounds = choose_bounds(lengths, counts, buckets)
            assert len(bounds) <= buckets and bounds[-1] == lengths[-1]
            least = min(padding(lengths, counts, [*some, lengths[-1]])
                        for some in combinations(lengths[:-1], min(buckets, 9) - 1))
            assert padding(lengths, counts, bounds) == least


def check(table, context=256, budget=1024):
    packed = pack_documents(table, context=context, budget=budget, buckets=5).collect()
    pieces = sorted((str(row.doc_id), row.start_token, row.end_token) for row in packed)
    encode = encoding(read_vocabulary()).encode_ordinary
    lengths = [(str(doc_id), len(encode(text or ""))) for doc_id, text in table.select("doc_id", "text").collect()]
    assert pieces == sorted((doc_id, start, min(start + context, length))
                            for doc_id, length in lengths for start in range(0, length, context))
    batches = defaultdict(list)
    for row in packed:
        assert row.n_tokens == row.end_token - row.start_token <= row.bucket_length
        batches[row.batch_id].append((row.bucket_length, row.slot))
    for rows in batches.values():
        assert len({length for length, _ in rows}) == 1 and len(rows) * rows[0][0] <= budget
        assert sorted(slot for _, slot in rows) == list(range(len(rows)))


def test_every_token_is_packed_once(documents, odd_documents, no_documents, monkeypatch):
    check(documents)
    check(odd_documents.withColumn("n_tokens", F.lit("x")))
    monkeypatch.setattr(packing, "SHARD_ROWS", 50)
    check(documents)
    assert pack_documents(no_documents).count() == 0


def test_totals_answer_every_context_limit(documents, odd_documents, no_documents):
    encode = encoding(read_vocabulary()).encode_ordinary
    for table in (documents, odd_documents):
        lengths = sorted(len(encode(row.text or "")) for row in table.collect())
        rows = sorted(context_totals(count_tokens(table)).collect(), key=lambda row: row.n_tokens)
        assert [row.n_tokens for row in rows] == sorted(set(lengths))
        below = -1
        for row in rows:
            assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
            for limit in {below + 1, row.n_tokens}:
                assert row.tokens_shorter + limit * row.documents_at_least == sum(
                    min(length, limit) for length in lengths)
            assert abs(row.quantile - sum(length <= row.n_tokens for length in lengths) / len(lengths)) < 1e-9
            below = row.n_tokens
    assert context_totals(count_tokens(no_documents)).count() == 0
