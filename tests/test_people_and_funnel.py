"""People behind devices, and funnels, against plain Python versions."""

from __future__ import annotations

import itertools
import random

import pytest

from tests.helpers import bag
from tidemark.operators.funnel import funnel, steps_reached
from tidemark.plans.people import link_devices


def _people(uses):
    """Plain version: merge groups of nodes until none meet."""
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for device, account in uses:
        if device is not None:
            top(("d", device))
            if account is not None:
                parent[top(("a", account))] = top(("d", device))
    groups = {}
    for node in list(parent):
        groups.setdefault(top(node), []).append(node)
    out = []
    for nodes in groups.values():
        devices = [n for kind, n in nodes if kind == "d"]
        out += [(d, min(devices), len(devices), len(nodes) - len(devices)) for d in devices]
    return out


def _made_up_uses(kind):
    if kind == "chain":
        return [(d, a) for d in range(300) for a in (d, d + 1)]
    if kind == "busy account":
        return [(d, 7) for d in range(500)] + [(d, d) for d in range(1000, 1100)]
    if kind == "none shared":
        return [(1, 1), (2, 2), (3, None), (None, 1), (None, None), (1, 1)]
    if kind == "empty":
        return []
    draw = random.Random(5)
    return [(draw.randrange(-300, 300), draw.choice([None, draw.randrange(400)])) for _ in range(500)]


@pytest.mark.parametrize("kind", ["chain", "busy account", "none shared", "empty", "random"])
def test_linked_devices_are_one_person(spark, kind):
    uses = _made_up_uses(kind)
    got = link_devices(spark.createDataFrame(uses, "device long, account long"))
    assert got.columns == ["device", "person", "n_devices", "n_accounts"]
    assert bag(got.collect()) == bag(_people(uses))


def test_funnel_tries_every_series_of_events(spark):
    draw = random.Random(11)
    steps, within = ["open", "fill", "pay"], 10
    rows = [
        (draw.randrange(2), draw.randrange(60), draw.randrange(-40, 40), draw.choice([*steps, " PAY\t", "Fill", "x", None]))
        for _ in range(500)
    ]
    rows += [(None, 1, 1, "open"), (1, None, 1, "open"), (1, 1, None, "open"), rows[0]]
    events = spark.createDataFrame(rows, "product int, device long, t long, name string")
    want = {}
    for key, own in itertools.groupby(sorted(r for r in rows if None not in r), key=lambda r: r[:2]):
        at = [[], [], []]
        for _, _, t, name in own:
            if name.strip().lower() in steps:
                at[steps.index(name.strip().lower())].append(t)
        for n in (1, 2, 3):
            for series in itertools.product(*at[:n]):
                if all(a < b for a, b in itertools.pairwise(series)) and series[-1] - series[0] <= within:
                    want[key] = n
    reached = steps_reached(events, ["product", "device"], "t", "name", steps, within)
    assert {(r.product, r.device): r.reached for r in reached.collect()} == want
    assert set(want.values()) == {1, 2, 3}
    for row in funnel(reached, "product", steps).collect():
        least = [k for k, n in want.items() if k[0] == row["product"] and n >= row.step_no]
        assert row.n_devices == len(least) and row.step == steps[row.step_no - 1]
