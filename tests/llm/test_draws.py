"""Tests for per-group sampling thresholds."""

import random

from starwright.llm.draws import compute_sampling_thresholds
from tests.builders import make_df


def test_thresholds_cover_sample_size_with_bounded_oversampling(spark):
    rng, sample_size = random.Random(0), 200
    groups = {
        name: [rng.randrange(-(2**63), 2**63) for _ in range(n)]
        for name, n in (("hot", 30_000), ("few", 7))
    }
    groups |= {"lowest": [-(2**63)] * 300, "highest": [2**63 - 1], None: [-1, 0]}
    draws_df = make_df(
        spark,
        [(name, draw) for name, draws in groups.items() for draw in draws],
        "name string, draw long",
    )
    thresholds = dict(
        compute_sampling_thresholds(
            draws_df.repartition(9), "name", sample_size
        ).collect()
    )
    for name, draws in groups.items():
        assert (
            min(sample_size, len(draws))
            <= sum(draw <= thresholds[name] for draw in draws)
            <= 2.5 * sample_size
        )
    assert compute_sampling_thresholds(draws_df.limit(0), "name", sample_size).isEmpty()
