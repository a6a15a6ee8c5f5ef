"""Seeded stratified train/test split with exact class quotas, without sorting the rows."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    startswith,
    substring,
    when,
)

_DIGITS_PER_PASS = 3


def largest_remainder_quotas(
    sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate ceil(fraction * total rows) across classes by the largest remainder method."""
    total_rows = sum(sizes.values())
    total_quota = math.ceil(total_rows * fraction)
    quotas = {label: size * total_quota // total_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * total_quota % total_rows), label)
    )
    for label in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    frame: DataFrame, key_col: str, label_col: str, test_fraction: Fraction, seed: int
) -> DataFrame:
    """Add `split_name` ('train' or 'test') and `test_quota`. `key_col` must be unique.

    Each key is hashed with the seed, and the lowest hashes in each class form the test set.
    The cutoff hash is found a few hex digits at a time, from histograms of at most 4096 bins
    per class. The split itself is then a plain comparison, so no input rows are shuffled.
    """
    row_hash = md5(concat(lit(f"{seed}|"), key_col))
    hashes = frame.select(label_col, row_hash.alias("ticket"))
    counts = _histogram(hashes, label_col, _DIGITS_PER_PASS)
    quotas = largest_remainder_quotas(
        {label: sum(bins.values()) for label, bins in counts.items()}, test_fraction
    )

    remaining_quotas = dict(quotas)
    cutoffs: dict[int, str] = {}
    while counts:
        for label, bins in counts.items():
            cutoffs[label], remaining_quotas[label] = _find_cutoff_bin(
                bins, remaining_quotas[label]
            )
        unresolved = {
            label: cutoffs[label] for label in counts if remaining_quotas[label]
        }
        if not unresolved:
            break
        in_cutoff_bin = startswith(
            "ticket", _lookup_by_class(label_col, unresolved, "string")
        )
        prefix_len = max(map(len, unresolved.values())) + _DIGITS_PER_PASS
        counts, prev_counts = (
            _histogram(hashes.filter(in_cutoff_bin), label_col, prefix_len),
            counts,
        )
        if counts == prev_counts:
            raise ValueError(
                f"{key_col} repeats, so the rows cannot be split by exact quotas"
            )

    is_test = row_hash < _lookup_by_class(label_col, cutoffs, "string")
    return frame.withColumns(
        {
            "split_name": when(is_test, "test").otherwise("train"),
            "test_quota": _lookup_by_class(label_col, quotas, "bigint"),
        }
    )


def _histogram(
    hashes: DataFrame, label_col: str, prefix_len: int
) -> dict[int, dict[str, int]]:
    counts: dict[int, dict[str, int]] = {}
    bins = hashes.groupBy(label_col, substring("ticket", 1, prefix_len)).count()
    for label, prefix, row_count in zip(*bins.toArrow().to_pydict().values()):
        counts.setdefault(label, {})[prefix] = row_count
    return counts


def _find_cutoff_bin(bins: Mapping[str, int], quota: int) -> tuple[str, int]:
    """Return the prefix of the first bin that would exceed the quota, and the remaining quota."""
    for prefix in sorted(bins):
        if bins[prefix] > quota:
            return prefix, quota
        quota -= bins[prefix]
    return "g", 0


def _lookup_by_class(
    label_col: str, values: Mapping[int, object], data_type: str
) -> Column:
    cases = [when(col(label_col) == label, value) for label, value in values.items()]
    return coalesce(*cases, lit(None)).cast(data_type)
