"""DataFrame-to-DataFrame operators shared by the jobs."""
from tessera.operators.aggregates import pivot_sums, rollup_with_level, sum_or_zero, sum_where
from tessera.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, bounded_broadcasts
from tessera.operators.profiling import describe_columns, exact_percentiles
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.sampling import keyed_poisson_sample, poisson_cdf, poisson_sample
from tessera.operators.sequences import (
    bucketed_neighbour,
    bucketed_prefix_sum,
    overlapping_pair_counts,
    run_starts,
    sessions,
)

__all__ = [
    "DEFAULT_BROADCAST_ROWS",
    "bounded_broadcast",
    "bounded_broadcasts",
    "bucketed_neighbour",
    "bucketed_prefix_sum",
    "describe_columns",
    "exact_percentiles",
    "keyed_poisson_sample",
    "overlapping_pair_counts",
    "pivot_sums",
    "poisson_cdf",
    "poisson_sample",
    "rollup_with_level",
    "run_starts",
    "sessions",
    "sum_or_zero",
    "sum_where",
    "top_k",
    "top_k_per_group",
]
from tessera.operators.spatial import nearest_neighbours, pairs_within

__all__ += ["nearest_neighbours", "pairs_within"]
