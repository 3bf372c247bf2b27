import random

import pytest

from tallyband.operators import balance, hierarchy, resolve_heads
from tests.compare import assert_rows


def compute_reference_heads(parents):
    for node in parents:
        depths, current = {}, node
        while current in parents and current not in depths:
            depths[current], previous, current = len(depths), current, parents[current]
        has_cycle = current in depths
        head = min(list(depths)[depths[current] :]) if has_cycle else previous
        yield node, head, depths[head], has_cycle


def assert_heads_match_reference(table, parents):
    assert_rows(
        resolve_heads(table("id bigint, up bigint", *parents.items()), "id", "up"),
        compute_reference_heads(parents),
    )


def test_resolves_roots_missing_parents_and_cycles(table):
    chains = {1: None, 2: 1, 3: 2, 4: 999, 5: 4, 6: 5}
    cycles = {7: 7, 8: 7, 30: 20, 20: 40, 40: 30}
    tail_with_smaller_ids = {10: 40, 9: 10, 11: 9, -5: 11}
    assert_heads_match_reference(table, chains | cycles | tail_with_smaller_ids)


def test_resolves_empty_and_root_only_tables(table):
    assert_heads_match_reference(table, {})
    assert_heads_match_reference(table, {1: None, 2: None})


def test_resolves_long_chain_and_long_cycle_with_tail(table):
    ids = random.Random(4).sample(range(10**12), 1_500)
    chain = ids[:700]
    cycle = ids[700:1_000]
    tail = ids[1_000:]
    parents = dict(zip(chain, [*chain[1:], None])) | dict(
        zip(cycle, [*cycle[1:], cycle[0]])
    )
    assert_heads_match_reference(
        table, parents | dict(zip(tail, [*tail[1:], cycle[17]]))
    )


@pytest.mark.parametrize("broadcast_walks", [0, 100, 10_000])
def test_resolves_random_graph_with_skewed_parent_key(
    table, monkeypatch, as_if_large, broadcast_walks
):
    monkeypatch.setattr(hierarchy, "BROADCAST_WALKS", broadcast_walks)
    monkeypatch.setattr(balance, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(balance, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(balance, "HOT_KEY_MIN_ROWS", 0)
    rng = random.Random(broadcast_walks)
    assert_heads_match_reference(
        table,
        {
            node: 17 if rng.random() < 1 / 3 else rng.randrange(410)
            for node in range(400)
        },
    )
