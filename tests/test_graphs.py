"""Tests that compare the graph algorithms with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tableferry import InvalidArgument
from tableferry.loads.migrate import filter_with_ancestors
from tableferry.operators.paths import longest_paths, shortest_paths
from tableferry.plans import dependencies
from tableferry.scratch import ScratchDirectory
from tests.support import to_multiset

SCHEMA = "job_id bigint, source_tables array<string>, target_table string"
EDGE_CASE_JOBS = [
    (101, ["own", "own", None], "own"),
    (102, ["shared"], "shared"),
    (103, None, "shared"),
    (104, ["both"], "both"),
    (105, ["both"], "both"),
    (106, ["both", "own"], None),
    (107, [None, "Own"], None),
    (108, ["ring_b"], "ring_a"),
    (109, ["ring_a", "shared"], "ring_b"),
]


def make_random_jobs(seed: int) -> list[tuple]:
    def sample_source_tables(n: int) -> list[str]:
        return [f"t{rng.randrange(n + 3)}" for _ in range(rng.randrange(3))]

    rng = random.Random(seed)
    jobs = [
        (job, sample_source_tables(n), f"t{n + rng.randrange(2)}")
        for n, job in enumerate(rng.sample(range(-40, 40), 60))
    ]
    return jobs + EDGE_CASE_JOBS


def get_upstream_jobs(jobs: list[tuple]) -> dict[int, set[int]]:
    return {
        job: {
            other for other, _, target in jobs if target and target in (sources or ())
        }
        - {job}
        for job, sources, _ in jobs
    }


GRAPHS = {
    "empty": [],
    "acyclic": EDGE_CASE_JOBS[:3],
    "first": make_random_jobs(1),
    "second": make_random_jobs(2),
}


@pytest.fixture(params=GRAPHS)
def jobs(request):
    return GRAPHS[request.param]


def test_assigns_execution_waves(frame, jobs):
    upstream, waves = get_upstream_jobs(jobs), {}
    for wave_no in range(1, len(jobs) + 1):
        ready = [
            job
            for job, deps in upstream.items()
            if job not in waves and deps <= waves.keys()
        ]
        waves |= dict.fromkeys(ready, wave_no)
    expected = [
        (job, len(deps), waves.get(job), job not in waves)
        for job, deps in upstream.items()
    ]
    assert to_multiset(
        dependencies.assign_execution_waves(frame(SCHEMA, *jobs))
    ) == to_multiset(expected)


def test_finds_downstream_jobs(frame, jobs):
    upstream = get_upstream_jobs(jobs)
    failed_jobs = [job for job, _, _ in jobs[:60:7]]
    nearest_failure = {job: (0, job) for job in failed_jobs}
    for hops in range(1, len(jobs)):
        affected_deps = {
            job: deps & nearest_failure.keys()
            for job, deps in upstream.items()
            if job not in nearest_failure
        }
        nearest_failure |= {
            job: (hops, min(nearest_failure[dep][1] for dep in deps))
            for job, deps in affected_deps.items()
            if deps
        }
    failed_df = frame("job_id bigint", *zip([*failed_jobs, None, -99]))
    result_df = dependencies.find_downstream_jobs(frame(SCHEMA, *jobs), failed_df)
    assert to_multiset(result_df) == to_multiset(
        (job, *failure) for job, failure in nearest_failure.items()
    )


def test_long_chain_converges_in_few_iterations(frame, monkeypatch):
    stage_calls = []
    original_stage = ScratchDirectory.stage
    monkeypatch.setattr(
        ScratchDirectory,
        "stage",
        lambda *args, **kwargs: stage_calls.append(1)
        or original_stage(*args, **kwargs),
    )
    chain_df = frame(
        SCHEMA, *((n, [f"t{n}", f"t{n + 1}"], f"t{n + 1}") for n in range(2000))
    )
    assert to_multiset(dependencies.assign_execution_waves(chain_df)) == to_multiset(
        (n, min(n, 1), n + 1, False) for n in range(2000)
    )
    result_df = dependencies.find_downstream_jobs(
        chain_df, frame("job_id bigint", (5,))
    )
    assert to_multiset(result_df) == to_multiset((n, n - 5, 5) for n in range(5, 2000))
    assert len(stage_calls) < 40


def test_path_lengths_do_not_overflow_in_cycles(frame):
    chain = [(n, n + 1, 1) for n in range(9)]
    cycle = [(10 + n, 10 + (n + 1) % 3, 400_000_000) for n in range(3)]
    edges_df = frame("via int, node int, length int", *chain, *cycle)
    start_nodes_df = frame("node int, origin int", (0, 0), (10, 10))
    chain_distances = [(n, n) for n in range(10)]
    cycle_distances = [(10 + n, 400_000_000 * n) for n in range(3)]
    assert to_multiset(
        shortest_paths(edges_df, start_nodes_df).drop("origin")
    ) == to_multiset(chain_distances + cycle_distances)
    assert to_multiset(longest_paths(edges_df, start_nodes_df)) == to_multiset(
        chain_distances + [(node, None) for node, _ in cycle_distances]
    )


def test_finds_independent_groups(frame, jobs):
    upstream, group_by_job = get_upstream_jobs(jobs), {job: job for job, _, _ in jobs}
    for job, _, target in jobs:
        for other in upstream[job] | {
            other
            for other, _, other_target in jobs
            if target and other_target == target
        }:
            min_group, max_group = sorted((group_by_job[job], group_by_job[other]))
            group_by_job = {
                member: min_group if group == max_group else group
                for member, group in group_by_job.items()
            }
    group_sizes = Counter(group_by_job.values())
    result_df = dependencies.find_independent_groups(frame(SCHEMA, *jobs))
    assert to_multiset(result_df) == to_multiset(
        (job, group, group_sizes[group]) for job, group in group_by_job.items()
    )


@pytest.mark.parametrize("chosen", [set(), {3}, {4}, {299, 100, 400, 500, 600, 700}])
def test_finds_ancestors_with_long_chains_cycles_and_dangling_references(frame, chosen):
    parents = {n: n - 1 for n in range(300)} | {400: 401, 401: 402, 402: 403, 403: 401}
    parents |= {500: 500, 600: 601, 601: 600, 700: None, 800: 299}
    hops_by_node, frontier, distance = {}, chosen, 0
    while frontier:
        hops_by_node |= dict.fromkeys(frontier, distance)
        frontier = {parents[n] for n in frontier} & parents.keys() - hops_by_node.keys()
        distance += 1
    rows = ((n, p, n in chosen or None) for n, p in parents.items())
    df = frame("id int, parent int, chosen boolean", *rows)
    result_df = filter_with_ancestors(df, "chosen", key="id", parent="parent")
    expected = ((n, parents[n], hops) for n, hops in hops_by_node.items())
    assert to_multiset(result_df.select("id", "parent", "hops")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("search", [shortest_paths, longest_paths])
def test_path_length_over_limit_raises_instead_of_clamping(frame, search):
    edges_df = frame(
        "via int, node int, length int", (1, 2, 600_000_000), (2, 3, 600_000_000)
    )
    with pytest.raises(InvalidArgument, match="a path has a length"):
        search(edges_df, frame("node int, origin int", (1, 1)))
