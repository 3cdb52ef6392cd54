"""Test DataFrame operators against brute-force results on inputs spanning many blocks."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby, pairwise, product

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, length

from marginbook.operators.components import connected_components
from marginbook.operators.cooccurrence import frequent_pairs, frequent_itemsets
from marginbook.operators.fixed_effects import fit_period_effects
from marginbook.operators.lookup import lookup, lookup_as_of
from marginbook.operators.medians import exact_medians
from marginbook.operators.near_matches import one_edit_pairs
from marginbook.operators.ordered import fill_forward, number_rows, running_totals
from marginbook.operators.repeats import repeat_rows, find_duplicate_rows
from marginbook.operators.slices import split_by_range
from tests.support import assert_rows_equal, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def _skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(30)}"])


@pytest.mark.parametrize(
    ("inclusive", "block_bits"), [(True, 2), (True, 5), (False, 3), (True, 9)]
)
def test_forward_fill_is_independent_of_block_size(spark, draw, inclusive, block_bits):
    def sample_nullable_int(non_null_rate: float) -> int | None:
        return draw.randrange(100) if draw.random() < non_null_rate else None

    rows = [
        (key, position, sample_nullable_int(0.3), sample_nullable_int(0.02))
        for key in range(3)
        for position in sorted(draw.sample(range(-300, 300), 150))
    ]
    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        last_non_null = (None, None)
        for _, position, *values in group:
            updated = tuple(
                prev if v is None else v
                for prev, v in zip(last_non_null, values, strict=True)
            )
            expected.append((key, position, *(updated if inclusive else last_non_null)))
            last_non_null = updated
    df = make_df(
        spark, draw.sample(rows, len(rows)), "key int, position long, a int, b int"
    )
    filled_df = fill_forward(df, ["key"], "position", ["a", "b"], inclusive, block_bits)
    assert_rows_equal(filled_df, expected)


def test_rows_are_numbered_without_gaps(spark, draw):
    values = draw.sample(range(10_000), 500)
    numbered_df = number_rows(
        make_df(spark, [(v,) for v in values], "v int"), [desc("v")], "n"
    )
    assert_rows_equal(
        numbered_df, [(v, n) for n, v in enumerate(sorted(values, reverse=True), 1)]
    )


def test_running_totals_carry_across_blocks(spark, draw):
    rows = [(_skewed_key(draw), step, draw.randrange(-9, 10)) for step in range(400)]
    expected = []
    for key, step, value in rows:
        group = [row for row in rows if row[0] == key]
        preceding = [row[2] for row in group if row[1] < step]
        lag_value = preceding[-1] if preceding else None
        expected.append(
            (key, step, sum(preceding) + value, sum(row[2] for row in group), lag_value)
        )
    value = col("value")
    df = make_df(spark, rows, "key string, step int, value int")
    result_df = running_totals(
        df,
        ["key"],
        ["step"],
        {"sum": value},
        overall={"all": value},
        previous={"lag": value},
    )
    assert_rows_equal(result_df.select("key", "step", "sum", "all", "lag"), expected)


def test_medians_are_exact(spark, draw):
    rows = [
        (_skewed_key(draw), draw.choice([None, 1.0, draw.random() * 3]))
        for _ in range(600)
    ]
    expected = []
    for key in {key for key, value in rows if value is not None}:
        values = [value for k, value in rows if k == key and value is not None]
        expected.append(
            (key, len(values), min(values), statistics.median(values), max(values))
        )
    df = make_df(spark, rows, "key string, value double")
    assert_rows_equal(exact_medians(df, ["key"], "value"), expected)


def test_lookup_is_null_safe_and_returns_all_matches(spark):
    df = make_df(spark, [(None,), (0,), (1,), (2,)], "key int")
    lookup_df = make_df(
        spark, [(None, "n"), (1, "a"), (1, "b")], "key int, fact string"
    )
    expected = [(None, "n"), (0, None), (1, "a"), (1, "b"), (2, None)]
    assert_rows_equal(lookup(df, lookup_df, ["key"]), expected)


def test_as_of_lookup_ignores_future_records(spark, draw):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(20)]
    records = [
        (key, day, draw.random()) for key in range(4) for day in draw.sample(days, 3)
    ]
    records.append((0, None, -1.0))
    rows = [(draw.randrange(5), draw.choice(days)) for _ in range(200)]
    expected = []
    for key, day in rows:
        candidates = [
            record[1:]
            for record in records
            if record[0] == key and (record[1] or date.min) <= day
        ]
        latest = max(
            candidates, key=lambda record: record[0] or date.min, default=(None, None)
        )
        expected.append((key, day, *latest))
    df = make_df(spark, rows, "key int, day date")
    lookup_df = make_df(spark, records, "key int, since date, fact double")
    assert_rows_equal(lookup_as_of(df, lookup_df, ["key"], "day", "since"), expected)


@given(
    st.lists(st.tuples(st.sampled_from([None, "a", "A"]), st.sampled_from([None, 1])))
)
@example([(None, None)] * 3)
def test_duplicates_plus_distinct_rows_equal_input(spark, rows):
    df = make_df(spark, rows, "text string, number int")
    assert_rows_equal(collect_rows(find_duplicate_rows(df)) + list(set(rows)), rows)


def test_repeated_rows_are_numbered_across_fan_out_chunks(spark):
    df = make_df(spark, [(times,) for times in (0, 1, 4, 9)], "times int")
    expected = [(times, copy) for times in (1, 4, 9) for copy in range(1, times + 1)]
    assert_rows_equal(repeat_rows(df, col("times"), "copy", fan_out=4), expected)


def test_range_slices_are_ordered_and_cover_all_rows(spark):
    values = [5] * 60 + list(range(40))
    slices = split_by_range(
        make_df(spark, [(value,) for value in values], "v long"), "v", 5
    )
    batches = [sorted(row[0] for row in slice_df.collect()) for slice_df in slices]
    assert len(batches) > 1
    assert [value for batch in batches for value in batch] == sorted(values)
    assert all(
        earlier[-1] < later[0] for earlier, later in pairwise(filter(None, batches))
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark, draw):
    chain = draw.sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 600)),
        (700, 701),
        (701, 700),
    ]
    labels = collect_rows(
        connected_components(make_df(spark, [*edges, (900, 900)], "a int, b int"))
    )
    groups = {
        frozenset(n for n, c in labels if c == component) for _, component in labels
    }
    assert groups == {
        frozenset(chain),
        frozenset(range(500, 600)),
        frozenset({700, 701}),
    }
    assert len(labels) == 252


def _one_edit_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:index] + long[index + 1 :] == short for index in range(len(long)))


def test_one_edit_pairs_finds_edits_at_any_position(spark, draw):
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("ab😀", repeat=size)
    ]
    long_text = "".join(draw.choices("abcdef", k=1_300))
    variants = [
        long_text[1:],
        long_text + "z",
        long_text[:512] + "z" + long_text[513:],
        "z" + long_text[1:-1] + "z",
    ]
    texts = sorted({*draw.sample(words, 120), "a", "b", long_text, *variants})
    expected = [pair for pair in combinations(texts, 2) if _one_edit_apart(*pair)]
    assert_rows_equal(
        one_edit_pairs(make_df(spark, [(text,) for text in texts], "text string")),
        expected,
    )


def test_one_edit_pairs_avoids_quadratic_time_on_long_strings(spark):
    texts_df = spark.range(3).selectExpr("repeat('a', 200000 + id * id) AS text")
    lengths_df = one_edit_pairs(texts_df).select(length("text_a"), length("text_b"))
    assert_rows_equal(lengths_df, [(200_000, 200_001)])


@pytest.mark.parametrize(("min_count", "tile_size"), [(1, 4), (2, 1), (3, 4), (3, 12)])
def test_pair_counts_are_independent_of_tile_size(spark, draw, min_count, tile_size):
    sizes = [40, 30, 30, 25, 13, 13, *(draw.randrange(1, 9) for _ in range(60))]
    baskets = [sorted(draw.sample(range(45), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        make_df(spark, rows, "basket int, item int"), min_count, tile_size
    )
    assert_rows_equal(
        pairs_df,
        [(*pair, count) for pair, count in counts.items() if count >= min_count],
    )


def test_frequent_itemsets_of_every_size_are_found(spark, draw):
    baskets = [sorted(draw.sample(range(11), draw.randrange(1, 8))) for _ in range(40)]
    subsets = (
        s for b in baskets for size in range(2, 8) for s in combinations(b, size)
    )
    expected = [
        (list(items), count) for items, count in Counter(subsets).items() if count >= 3
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert max(len(items) for items, _ in expected) >= 4
    assert_rows_equal(
        frequent_itemsets(make_df(spark, rows, "basket int, item int"), 3), expected
    )


def test_large_basket_is_counted_without_pair_explosion(spark):
    large_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = make_df(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], "basket long, item long"
    )
    assert_rows_equal(frequent_pairs(large_df.union(small_df), 3), [(5, 6, 3)])


def test_period_effects_match_least_squares_solution(spark, draw):
    periods = ["p0", "p1", "p2", "p3", "p4"]
    observations = [
        (subject, period, draw.gauss(subject + periods.index(period), 0.3))
        for subject in range(25)
        for period in {
            "p2" if subject % 5 else "p0",
            *draw.sample(periods, draw.randrange(3)),
        }
    ]
    non_base_periods = [period for period in periods if period != "p2"]
    design = [
        [s == n for n in range(25)] + [p == name for name in non_base_periods]
        for s, p, _ in observations
    ]
    coefficients = np.linalg.lstsq(
        np.array(design, float), [obs[2] for obs in observations], rcond=None
    )[0]
    effects = dict(
        zip(non_base_periods, coefficients[25:].tolist(), strict=True),
        p2=0.0,
        x=None,
        y=None,
    )

    observations += [(99, "x", 1.0), (99, "y", 2.0)]
    counts = Counter(period for _, period, _ in observations)
    result_df = fit_period_effects(
        make_df(spark, observations, "subject int, period string, value double")
    )
    assert_rows_equal(
        result_df,
        [(period, counts[period], effect) for period, effect in effects.items()],
    )
