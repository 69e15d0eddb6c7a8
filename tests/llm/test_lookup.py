"""Questions of many small chunks to many small shards."""

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import lookup


def asked_by(spark, chunks, most):
    """Each of ``chunks`` chunks asks about 40 keys of its own and 10 that all of them have."""

    def ask(table):
        chunk = table["id"][0].as_py()
        own = np.random.default_rng(chunk).integers(0, 1 << 64, 40, dtype=np.uint64)
        keys = np.unique(np.concatenate([own, np.random.default_rng(10**6).integers(0, 1 << 64, 10, dtype=np.uint64)]))
        return lookup.question(chunk, keys, np.full(len(keys), chunk + 1, dtype=np.uint32), chunks, most)

    return spark.range(chunks).groupBy("id").applyInArrow(ask, lookup.ASKED)


@pytest.mark.parametrize("chunks", [1, 4, 5, 30])
def test_answers_come_back_in_the_order_of_the_keys(spark, chunks):
    def total(group, values):
        return np.bincount(group, weights=values).astype(np.uint64)[group]

    replies = lookup.answers(asked_by(spark, chunks, 4), total, np.uint32, chunks, 4).toArrow()
    shared = np.random.default_rng(10**6).integers(0, 1 << 64, 10, dtype=np.uint64)
    for chunk in range(chunks):
        own = np.random.default_rng(chunk).integers(0, 1 << 64, 40, dtype=np.uint64)
        keys = np.unique(np.concatenate([own, shared]))
        found = lookup.answered(replies.filter(pa.compute.equal(replies["chunk"], chunk)), np.uint64)
        assert found.tolist() == np.where(np.isin(keys, shared), chunks * (chunks + 1) // 2, chunk + 1).tolist()


def test_twice_the_text_sends_twice_the_rows(spark):
    # 32 and 64 chunks need three steps of at most 4 ways; a row for each chunk and shard would be 256 and 1024.
    sent = [asked_by(spark, n, 4).count() for n in (8, 16, 32, 64)]
    assert all(b <= 2.1 * a for a, b in zip(sent[1:], sent[2:]))
    last = lookup.delivered(asked_by(spark, 64, 4), 64, 4)
    assert last.count() <= 64 * 4
    assert last.groupBy("shard").count().agg({"count": "max"}).first()[0] <= 4


def test_keys_of_many_gigabytes_are_written_once():
    # 4 MB of text each: 10 GB and 60 GB.
    for chunks in (2500, 15000):
        steps, shards = lookup.route(chunks)
        assert steps == 1 and shards <= lookup.WAYS and chunks <= 4 * shards
