"""Groups that share elements, against comparing all pairs."""

import random
from itertools import permutations

import pytest

from tessera.operators import overlaps
from tessera.plans import calls


def groups(count, largest, seed=3):
    rng = random.Random(seed)
    found = {f"g{i}": {rng.randrange(120) for _ in range(rng.randrange(1, largest))} for i in range(count)}
    # One element is in nearly every group.
    return {g: held | {1000} for g, held in found.items()} | {"same": found["g0"] | {1000}, "alone": {2000}}


@pytest.mark.parametrize("extra", [0.0, 0.25, 0.9])
def test_candidates_miss_no_pair_that_shares_enough(spark, extra):
    sets = groups(30, 60)
    least = {g: max(2, -(-len(held) // 2)) for g, held in sets.items()}
    rows = [(g, e, len(held), least[g]) for g, held in sets.items() for e in held]
    members = spark.createDataFrame(rows, "name string, element bigint, size bigint, least bigint")
    got = {tuple(r) for r in overlaps.overlap_candidates(members, "name", "element", extra).collect()}
    want = {(a, b) for a, b in permutations(sets, 2) if len(sets[a] & sets[b]) >= least[a]}
    assert want <= got


def test_an_element_of_all_groups_pairs_none_of_them(spark):
    rows = [(f"g{g}", e, 6, 2) for g in range(20) for e in [*range(10 * g, 10 * g + 5), 1000]]
    members = spark.createDataFrame(rows, "name string, element bigint, size bigint, least bigint")
    assert overlaps.overlap_candidates(members, "name", "element").count() == 0


def test_extra_lookups_drop_groups_that_meet_by_chance(spark):
    # Every two groups have one element in common; only the last two share enough.
    sets = {f"g{g}": {(min(g, h), max(g, h)) for h in range(12) if h != g} for g in range(12)}
    sets |= {"x": {(50, i) for i in range(12)}, "y": {(50, i) for i in range(2, 13)}}
    rows = [(g, f"{e}", len(held), 8) for g, held in sets.items() for e in held]
    members = spark.createDataFrame(rows, "name string, element string, size bigint, least bigint")
    found = overlaps.overlap_candidates(members, "name", "element", extra=0.25)
    assert sorted(map(tuple, found.collect())) == [("x", "y"), ("y", "x")]


def test_callees_called_together_on_odd_lines(spark, scratch):
    both = [f"{i} a" for i in range(20)] + [f"{i} b" for i in range(9, 30)]
    # Made-up lines: repeated calls, an empty caller, an empty callee, no callee and no text at all.
    odd = ["3 a", "3 a  ", " a", " b", "7  a", "8", "", None]
    # One caller calls everyone, which alone connects nobody.
    lines = [*both, *odd, *(f"hot {c}" for c in ["a", "b", *range(100, 140)])]
    rows = [("calls/1", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "source_file string, line_offset bigint, value string").write.parquet(f"{scratch}/call_pairs.parquet")
    got = sorted(map(tuple, calls.callees_called_together(spark, scratch).collect()))
    # Of 31 callers 21 call a, 22 call b and 12 call both.
    assert got == [
        ("a", "b", 21, 12, 12 / 21, pytest.approx(12 / 21 / (22 / 31))),
        ("b", "a", 22, 12, 12 / 22, pytest.approx(12 / 22 / (21 / 31))),
    ]


def test_estimates_of_large_groups(spark, monkeypatch):
    # Few elements are drawn here, so that the groups count as large.
    monkeypatch.setattr(overlaps, "DRAWN", 1500)
    sizes = {"a": range(0, 6000), "b": range(5000, 9000), "c": range(8990, 14000), "d": range(0, 50)}
    members = spark.createDataFrame([(g, e) for g, held in sizes.items() for e in held], "name string, element bigint")
    got = {(r.a, r.b): (r.shared, r.total) for r in overlaps.similar_groups(members, "name", "element", 0.05).collect()}
    assert got == {("a", "b"): (1000.0, 9000.0)}


def test_no_groups(spark):
    members = spark.createDataFrame([], "name string, element bigint")
    assert overlaps.similar_groups(members, "name", "element", 0.05).count() == 0
