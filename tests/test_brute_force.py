"""Test graph, string and sketch algorithms against brute-force implementations. All typos are synthetic."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mealgrid.operators.components import label_components
from mealgrid.operators.matching import _candidates, match_nearest_names
from mealgrid.operators.similarity import find_similar_sites
from mealgrid.operators.spelling import edit_keys
from mealgrid.operators.text_lines import MAX_GAP, MAX_RISE, build_text_lines
from mealgrid.plans.dishes.grouping import dish_name_clusters, similar_site_menus
from mealgrid.plans.orders.estimates import (
    approx_distinct_diners,
    approx_frequent_dishes,
)
from mealgrid.plans.orders.intake import order_repairs
from mealgrid.plans.scans.repair import ocr_name_matching
from mealgrid.sources.literals import create_literal_df
from mealgrid.sources.tables import SCHEMAS
from mealgrid.specs import load_sql
from tests.builders import day, form, make_word_rows
from tests.checks import query, collect_sorted_rows, count_shuffled_rows

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def groups_by_label(member_labels):
    groups = defaultdict(set)
    for member, label in member_labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def jaccard_pairs(dishes):
    menus = defaultdict(set)
    for site, *dish in dishes:
        menus[site].add(tuple(dish))
    return {
        (
            a,
            b,
            len(menus[a] & menus[b]),
            len(menus[a] & menus[b]) / len(menus[a] | menus[b]),
        )
        for a, b in combinations(sorted(menus), 2)
    }


def test_label_components_handles_chain_star_and_sparse_graphs(spark):
    rng = Random(1)
    edges = [
        *pairwise(range(2_000)),
        *((2_000, spoke) for spoke in range(2_000, 3_000)),
    ]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(200)
    ]
    components_df = label_components(
        spark.range(3_500), "id", create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert groups_by_label(components_df.collect()) == connected_components(
        range(3_500), edges
    )


def test_text_lines_match_brute_force_components(strained_spark):
    rng = Random(4)
    # Grid steps divide both tolerances, so many pairs fall exactly on a threshold. Some anchors lie outside the page.
    pages = [
        [
            (rng.randint(-4, 30) * MAX_GAP / 5, rng.randint(-2, 14) * MAX_RISE / 3)
            for _ in range(rng.randint(1, 30))
        ]
        for _ in range(100)
    ]
    pages += [
        [(rng.uniform(0, 0.5), rng.uniform(0, 0.012)) for _ in range(5)]
        for _ in range(300)
    ]
    dense_band = [
        (rng.choice([0, 0.31, 0.62, 7]) + rng.random() / 9, 0.5 + rng.random() / 200)
        for _ in range(1_500)
    ]
    pages += [
        dense_band,
        [(0.1, 0.5), (math.nan, 0.5), (0.2, 0.5), (0.2, math.inf), (0.2, math.inf)],
    ]

    expected, rows = set(), []
    for file_id, anchors in enumerate(pages):
        edges = [
            (i, j)
            for (i, a), (j, b) in combinations(enumerate(anchors), 2)
            if abs(a[0] - b[0]) < MAX_GAP and abs(a[1] - b[1]) < MAX_RISE
        ]
        expected |= {
            (file_id, line) for line in connected_components(range(len(anchors)), edges)
        }
        rows += make_word_rows(
            file_id, [(1, str(index), *anchor) for index, anchor in enumerate(anchors)]
        )
    lines = build_text_lines(
        create_literal_df(strained_spark, rows, SCHEMAS["ocr_words"])
    ).collect()
    assert {
        (line.file_id, frozenset(map(int, line.text.split()))) for line in lines
    } == expected


def test_text_lines_fast_path_shuffles_once_and_matches_dense_page_path(
    spark, strained_spark
):
    rng, no_aqe_spark, rows = Random(5), spark.newSession(), []
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    no_aqe_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    for file_id in range(100):
        anchors = [
            (rng.randint(-4, 30) * MAX_GAP / 5, rng.randint(-2, 14) * MAX_RISE / 3)
            for _ in range(file_id + 1)
        ]
        rows += make_word_rows(
            file_id,
            [
                (rng.randint(1, 2), f"丼{n}", *anchor)
                for n, anchor in enumerate(anchors)
            ],
        )
    fast_path_df, dense_path_df = (
        build_text_lines(create_literal_df(session, rows, SCHEMAS["ocr_words"]))
        for session in (no_aqe_spark, strained_spark)
    )
    assert count_shuffled_rows(fast_path_df) == len(rows)
    assert collect_sorted_rows(fast_path_df) == collect_sorted_rows(dense_path_df)


@many_examples
@given(st.text("a丼𠮷", max_size=4), st.text("a丼𠮷", max_size=4))
def test_names_share_edit_key_iff_within_one_edit(a, b):
    assert bool(set(edit_keys(a)) & set(edit_keys(b))) == (edit_distance(a, b) <= 1)


def test_name_clusters_match_brute_force_components(setting):
    spark, data_dir = setting
    name_rows = query(
        data_dir,
        f"SELECT name FROM day_tabs UNION ALL SELECT dish FROM ({load_sql('form_days')})",
    )
    name_counts = Counter(name for (name,) in name_rows if name)
    normalized = {
        name: b"".join(
            unicodedata.normalize("NFKC", name).lower().encode().split()
        ).decode()
        for name in name_counts
    }

    def is_fuzzy_match(a, b):
        prefix_len = next(
            (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
            min(len(a), len(b)),
        )
        within_one_edit = any(
            a[prefix_len + i :] == b[prefix_len + j :]
            for i, j in ((0, 1), (1, 0), (1, 1))
        )
        return a == b or (within_one_edit and min(len(a), len(b)) >= 6)

    clusters = connected_components(
        name_counts,
        [
            (a, b)
            for a, b in combinations(name_counts, 2)
            if is_fuzzy_match(normalized[a], normalized[b])
        ],
    )
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for cluster in clusters
        for name in cluster
    ]
    assert collect_sorted_rows(dish_name_clusters(spark, data_dir)) == sorted(expected)


def best_match(text, name_counts):
    candidates = [
        (name, count)
        for name, count in name_counts.items()
        if len(set(text) - set(name)) <= 2
    ]
    distance, _, name = min(
        ((edit_distance(text, name), -count, name) for name, count in candidates),
        default=(3, 0, ""),
    )
    return (name, distance) if distance <= 2 else (None, None)


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_nearest_names_match_brute_force_with_either_strategy(spark, crowd):
    rng = Random(crowd)

    def generate_names(count):
        short_names = [
            "".join(rng.choices("ab丼𠮷", k=rng.randint(1, 9))) for _ in range(count)
        ]
        return sorted(
            {
                *short_names,
                *("長" * rng.randint(44, 48) + name[:3] for name in short_names[:15]),
            }
        )

    name_counts_by_site = {
        site: {name: rng.randint(1, 3) for name in generate_names(count)}
        for site, count in ((1, 120), (2, 10), (3, 0))
    }
    scanned_rows = [
        (site, name) for site in name_counts_by_site for name in generate_names(150)
    ]
    known_rows = [
        (site, *entry)
        for site in name_counts_by_site
        for entry in name_counts_by_site[site].items()
    ]
    matches_df = match_nearest_names(
        create_literal_df(spark, scanned_rows, "site_id bigint, text string"),
        create_literal_df(
            spark, known_rows, "site_id bigint, name string, uses bigint"
        ),
        ["site_id"],
        crowd,
    )
    assert collect_sorted_rows(matches_df) == [
        (site, name, *best_match(name, name_counts_by_site[site]))
        for site, name in scanned_rows
    ]


def test_long_notes_with_common_prefix_avoid_all_pairs_comparison(spark):
    rng = Random(5)
    prefix = "お手数ですが、いつもの弁当にしてください。" * 4
    notes = [
        prefix + "".join(rng.choices("abcdefgh", k=30)) + prefix[:40]
        for _ in range(600)
    ]
    known_df = create_literal_df(
        spark,
        [(1, note, 1) for note in notes],
        "site_id bigint, name string, uses bigint",
    )
    typos = {
        note[:pos] + "誤" + note[pos + 2 :]: note
        for note in notes
        for pos in [rng.randrange(150)]
    }
    texts_df = create_literal_df(
        spark, [(1, typo) for typo in typos], "site_id bigint, text string"
    )
    assert sum(
        pairs_df.count()
        for pairs_df in _candidates(texts_df, known_df, ["site_id"], 200)
    ) < 20 * len(notes)
    assert (
        dict(
            collect_sorted_rows(
                match_nearest_names(texts_df, known_df, ["site_id"]),
                "text",
                "matched_name",
            )
        )
        == typos
    )


def test_ocr_names_match_nearest_published_name(setting):
    spark, data_dir = setting
    boxes = query(
        data_dir,
        f"""WITH words AS (FROM ocr_words)
        SELECT site_id, text FROM ({load_sql("box_texts_of_words")})
        JOIN (SELECT DISTINCT file_id, site_id FROM words) USING (file_id)
        WHERE layout = 'two_page' AND field = 'name' AND text NOT IN ('', '|')""",
    )
    name_counts_by_site = defaultdict(Counter)
    for site, name in query(
        data_dir, "SELECT site_id, name FROM day_tabs WHERE name <> ''"
    ):
        name_counts_by_site[site][name] += 1
    scanned_counts = Counter((site, text.replace("|", "", 1)) for site, text in boxes)
    expected = [
        (site, name, count, *best_match(name, name_counts_by_site[site]))
        for (site, name), count in sorted(scanned_counts.items())
    ]
    assert collect_sorted_rows(ocr_name_matching(spark, data_dir)) == expected


def test_unknown_choices_match_nearest_dish_in_same_tab(setting):
    spark, data_dir = setting
    dishes_by_tab = defaultdict(dict)
    for *tab_key, dish, portions in query(data_dir, load_sql("offer_demand")):
        dishes_by_tab[*tab_key][dish] = portions
    line_counts = Counter(
        query(
            data_dir,
            f"SELECT site_id, week_start, weekday, dish FROM ({load_sql('order_lines')})",
        )
    )
    expected = [
        (*tab_key, dish, portions, *best_match(dish, dishes_by_tab[*tab_key]))
        for (*tab_key, dish), portions in sorted(line_counts.items())
        if dish not in dishes_by_tab[*tab_key]
    ]
    assert collect_sorted_rows(order_repairs(spark, data_dir)) == expected
    assert any(row[-1] for row in expected)


def test_similar_sites_have_exact_scores_and_high_recall(spark, sample_dir):
    all_pairs = jaccard_pairs(
        query(
            sample_dir, "SELECT site_id, menu_date, name FROM day_tabs WHERE name <> ''"
        )
    )
    similar_pairs, highly_similar_pairs = (
        {pair for pair in all_pairs if pair[3] >= threshold} for threshold in (0.5, 0.7)
    )
    actual = set(collect_sorted_rows(similar_site_menus(spark, sample_dir)))
    assert highly_similar_pairs <= actual <= similar_pairs
    assert len(actual) >= 0.95 * len(similar_pairs) > 0


def test_blocked_join_finds_all_pairs_in_large_site_cluster(strained_spark):
    rng = Random(2)
    dishes = [
        (site, day("05-01"), f"{'big' if site < 20 else site} {dish_no}")
        for site in range(60)
        for dish_no in rng.sample(range(200), 185)
    ]
    dishes_df = create_literal_df(
        strained_spark, dishes, "site_id bigint, menu_date date, name string"
    )
    expected = sorted(pair for pair in jaccard_pairs(dishes) if pair[3] >= 0.5)
    assert (
        collect_sorted_rows(find_similar_sites(dishes_df, 0.5, block_size=3))
        == expected
    )
    assert len(expected) == 190


def test_approx_distinct_diners_are_close_to_exact_counts(setting):
    spark, data_dir = setting
    exact_counts = query(
        data_dir,
        f"""SELECT dish, month, count(DISTINCT (site_id, user_name))
        FROM (SELECT *, unnest([strftime(week_start + weekday - 1, '%Y%m'), 'all']) AS month
            FROM ({load_sql("order_lines")}) WHERE user_name <> '')
        GROUP BY ALL""",
    )
    for estimate, exact in zip(
        collect_sorted_rows(approx_distinct_diners(spark, data_dir)),
        sorted(exact_counts),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2] == pytest.approx(exact[2], rel=0.03)


def assert_frequent_dishes_hold(spark, data_dir):
    exact_counts = dict(
        query(
            data_dir,
            f"SELECT dish, count(*) FROM ({load_sql('order_lines')}) GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    estimates = collect_sorted_rows(approx_frequent_dishes(spark, data_dir))
    assert (
        {dish for dish, _, _ in estimates}
        >= {dish for dish in exact_counts if exact_counts[dish] >= 0.005 * total}
        > set()
    )
    for dish, portions, total_portions in estimates:
        assert total_portions == total
        assert exact_counts[dish] >= 0.004 * total
        assert abs(portions - exact_counts[dish]) <= 0.001 * total


def test_frequent_dishes_stay_within_error_bounds(setting):
    assert_frequent_dishes_hold(*setting)


def test_frequent_dishes_stay_within_error_bounds_when_sketch_overflows(spark, data):
    def make_choices(form_id):
        shared_dish = (
            "rare"
            if form_id % 52 == 1
            else "just enough" if form_id % 40 == 0 else "special"
        )
        return [shared_dish, *(f"note {form_id} {weekday}" for weekday in range(4))]

    for part in range(2):
        data.add(
            order_forms=[
                form(form_id, "aki", *make_choices(form_id))
                for form_id in range(part, 20_000, 2)
            ]
        )
    assert_frequent_dishes_hold(spark, data.path)
