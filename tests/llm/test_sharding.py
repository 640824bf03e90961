"""The ring's division of cells against keys that walk the ring one by one."""

import random
from collections import deque

from tillpace.llm.sharding import RING_BITS, deal_cells, ring_nodes


def walk(counts, shards, virtual_nodes):
    """The shard of each (cell, rank): the next one clockwise with room, earlier keys first."""
    total, nodes = sum(counts.values()), ring_nodes(shards, virtual_nodes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    waiting, found = deque(), {}
    for turn in (0, 1):
        for cell in range(1 << RING_BITS):
            if not turn:
                waiting.extend((cell, rank) for rank in range(counts.get(cell, 0)))
            for shard in nodes.get(cell, ()):
                while waiting and room[shard]:
                    found[waiting.popleft()] = shard
                    room[shard] -= 1
    return found


def test_cells_are_divided_as_single_keys_would_be():
    rng = random.Random(7)
    for shards, keys in ((1, 5), (3, 2), (7, 900), (24, 5000)):
        counts = {}
        for _ in range(keys):
            cell = 77 if rng.random() < 0.3 else rng.randrange(1 << RING_BITS)  # one cell holds a third
            counts[cell] = counts.get(cell, 0) + 1
        dealt, slots = {}, {}
        for cell, low, high, shard, slot in deal_cells(counts, shards, 16):
            dealt |= {(cell, rank): shard for rank in range(low, high)}
            slots.setdefault(shard, []).extend(range(slot, slot + high - low))
        assert dealt == walk(counts, shards, 16) and len(dealt) == keys
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
