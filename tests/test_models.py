"""Models beat simple baselines on held-out data, avoid data leakage, and handle messy input."""

import re
from collections import defaultdict
from datetime import date
from itertools import pairwise, product
from math import isfinite
from random import Random

import numpy as np
import pytest

from mealgrid.models.designs import extract_dish_positions
from mealgrid.operators.extraction import archived_scans, explode_dishes
from mealgrid.operators.layout import get_layout_boxes
from mealgrid.plans import predictions
from mealgrid.plans.scans.extract import extract_menu, header_dates
from mealgrid.sources.tables import Tables
from mealgrid.specs import load_sql
from tests.builders import day, form, make_menu_words, tab, make_word_rows
from tests.checks import to_multiset, connect_duckdb, query, collect_sorted_rows
from tests.messy import generate_messy_tables


def score(data_dir, predictions_df, sql):
    """Run ``sql`` and return its single row. The query can read ``predicted``, ``lines`` and ``demand``."""
    connection = connect_duckdb(data_dir)
    connection.register("predicted", predictions_df.toArrow())
    connection.execute(f"CREATE VIEW lines AS {load_sql('order_lines')}")
    connection.execute(f"CREATE VIEW demand AS {load_sql('offer_demand')}")
    [row] = connection.execute(sql).fetchall()
    return row


def test_forecast_beats_site_mean_baseline(spark, sample_dir):
    unmatched_count, min_forecast, rmse, baseline_rmse = score(
        sample_dir,
        predictions.demand_forecast(spark, sample_dir),
        """SELECT count_if(portions IS NULL OR forecast IS NULL), min(forecast),
            sqrt(avg((portions - forecast) ** 2)), sqrt(avg((portions - site_mean) ** 2))
        FROM (SELECT *, dish AS name FROM demand WHERE week_start >= '2023-04-03')
        FULL JOIN predicted USING (site_id, week_start, weekday, name)
        LEFT JOIN (SELECT site_id, avg(portions) AS site_mean FROM demand WHERE week_start < '2023-04-03' GROUP BY 1)
            USING (site_id)""",
    )
    assert unmatched_count == 0
    assert min_forecast >= 0
    assert rmse < 0.75 * baseline_rmse


def test_recommendations_beat_site_popularity_baseline(spark, sample_dir):
    row_count, expected_count, offered_count, hits, baseline_hits = score(
        sample_dir,
        predictions.dish_recommendations(spark, sample_dir),
        """WITH offered AS (FROM demand WHERE week_start = '2023-04-24'),
        earlier AS (FROM lines WHERE week_start < '2023-04-24'),
        chosen AS (FROM lines SEMI JOIN predicted USING (site_id, user_name) WHERE week_start = '2023-04-24'),
        favourites AS (
            FROM offered LEFT JOIN (SELECT site_id, dish, count(*) AS n FROM earlier GROUP BY ALL) USING (site_id, dish)
            QUALIFY row_number() OVER (PARTITION BY site_id, weekday ORDER BY n DESC NULLS LAST, dish) = 1
        )
        SELECT (SELECT count(*) FROM predicted),
            (SELECT count(DISTINCT (site_id, user_name, offered.weekday))
                FROM earlier JOIN offered USING (site_id) WHERE user_name <> ''),
            (SELECT count(*) FROM predicted SEMI JOIN offered USING (site_id, weekday, dish)),
            (SELECT count(*) FROM chosen SEMI JOIN predicted USING (site_id, user_name, weekday, dish)),
            (SELECT count(*) FROM chosen SEMI JOIN favourites USING (site_id, weekday, dish))""",
    )
    assert row_count == expected_count == offered_count
    assert hits > 1.15 * baseline_hits


def test_opt_in_probabilities_beat_best_constant_baseline(spark, sample_dir):
    mismatch_count, brier_score, baseline_brier_score = score(
        sample_dir,
        predictions.opt_in_prediction(spark, sample_dir),
        """WITH people AS (
            SELECT site_id, user_name,
                count(DISTINCT week_start) FILTER (opt_in = 'あり' AND week_start < '2023-04-24') AS weeks,
                (count(*) FILTER (opt_in = 'あり' AND week_start = '2023-04-24') > 0)::INTEGER AS outcome
            FROM order_forms WHERE user_name <> '' GROUP BY 1, 2 HAVING min(week_start) < '2023-04-24'
        )
        SELECT count_if(weeks IS DISTINCT FROM weeks_opted_in), avg((outcome - probability) ** 2), var_pop(outcome)
        FROM people FULL JOIN predicted USING (site_id, user_name)""",
    )
    assert mismatch_count == 0
    assert brier_score < 0.75 * baseline_brier_score


def test_imputed_prices_beat_global_median_baseline(spark, sample_dir):
    unmatched_count, mae, baseline_mae = score(
        sample_dir,
        predictions.price_imputation(spark, sample_dir),
        """SELECT count_if(menu_date IS NULL OR estimated_price IS NULL), avg(abs(price - estimated_price)),
            avg(abs(price - (SELECT median(price) FROM day_tabs WHERE name <> '' AND week_start <> '2023-04-24')))
        FROM (FROM day_tabs WHERE name <> '' AND (price IS NULL OR week_start = '2023-04-24'))
        FULL JOIN predicted USING (site_id, week_start, weekday, row_no, name)""",
    )
    assert unmatched_count == 0
    assert mae < 0.3 * baseline_mae


def test_word_role_classifier_generalises_to_later_documents(spark, sample_dir):
    role_count, unmatched_count, min_recall = score(
        sample_dir,
        predictions.word_role_classifier(spark, sample_dir),
        """WITH truth AS (
            SELECT file_id, word_seq, coalesce(max(field), 'other') AS role
            FROM ocr_words w JOIN menu_files USING (file_id)
            LEFT JOIN (FROM layout_boxes WHERE layout = 'two_page' AND field IN ('name', 'price')) b
                ON w.page = b.page AND left_bottom_x BETWEEN x0 AND x1 AND left_bottom_y BETWEEN y0 AND y1
            WHERE created_at >= '2023-03-01' GROUP BY ALL
        )
        SELECT count(*), sum(unmatched), min(recall) FROM (
            SELECT count_if(predicted_role IS NULL) AS unmatched, avg((role = predicted_role)::INTEGER) AS recall
            FROM truth FULL JOIN predicted USING (file_id, word_seq) GROUP BY role
        )""",
    )
    assert (role_count, unmatched_count) == (3, 0)
    assert min_recall > 0.85


def test_segment_clusters_are_compact_and_converged(spark, sample_dir):
    segments_df = predictions.diner_segments(spark, sample_dir)
    order_rates_sql = ", ".join(
        f"avg((coalesce(menu_day{weekday}, '') <> '')::INTEGER)"
        for weekday in range(1, 6)
    )
    expected_features = connect_duckdb(sample_dir).execute(
        f"""SELECT site_id, user_name, {order_rates_sql} FROM (SELECT DISTINCT * FROM order_forms)
        WHERE opt_in = 'あり' AND user_name <> '' GROUP BY ALL"""
    )
    rows = segments_df.collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        expected_features.fetchall()
    )

    points = np.array([row[2:-1] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() > 0.98
    assert (
        assigned_sq_distances.sum() < 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("job", "first_hidden_week"),
    [
        (predictions.demand_forecast, "04-03"),
        (predictions.dish_recommendations, "04-24"),
        (predictions.opt_in_prediction, "04-24"),
    ],
)
def test_predictions_are_unaffected_by_held_out_forms_or_skew_handling(
    spark, strained_spark, messy_dir, data, job, first_hidden_week
):
    tables = generate_messy_tables(seed=7)
    training_forms = [
        row for row in tables["order_forms"] if row[2] < day(first_hidden_week)
    ]
    data.add(day_tabs=tables["day_tabs"], order_forms=training_forms)
    predicted = job(spark, data.path).collect()
    assert predicted and all(row[-1] is not None for row in predicted)
    assert to_multiset(predicted) == to_multiset(
        job(strained_spark, messy_dir).collect()
    )


def test_price_imputation_falls_back_to_dish_site_and_global_estimates(spark, data):
    training_rows = tab(1, {"a": 400, "b": 420, "free": 0}) + tab(
        1, {"a": 600, "c": 900}, site=2
    )
    held_out_rows = tab(1, {"a": 1, "c": 1, "free": 1}, week="04-24") + tab(
        1, {"new": 1}, site=3, week="04-24"
    )
    estimates = predictions.price_imputation(
        spark, data.add(day_tabs=training_rows + held_out_rows)
    )
    assert collect_sorted_rows(estimates, "name", "estimated_price") == [
        ("a", 400),
        ("c", 900),
        ("free", 410),
        ("new", 510),
    ]


def test_models_predict_with_minimal_training_data(spark, data):
    data.add(
        day_tabs=tab(1, {"a": None}, week="04-24"),
        order_forms=[form(1, "aki", "x", week="04-17")],
    )
    for job in (
        predictions.demand_forecast,
        predictions.opt_in_prediction,
        predictions.price_imputation,
    ):
        [row] = job(spark, data.path).collect()
        assert isfinite(row[-1]) and row[-1] >= 0
    assert collect_sorted_rows(predictions.dish_recommendations(spark, data.path)) == [
        (1, "aki", 1, "a")
    ]
    assert collect_sorted_rows(predictions.diner_segments(spark, data.path)) == [
        (1, "aki", 1, 0, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        predictions.price_imputation,
        predictions.diner_segments,
        predictions.word_role_classifier,
        predictions.layout_discovery,
    ],
)
def test_messy_input_produces_no_null_predictions(strained_spark, messy_dir, job):
    rows = job(strained_spark, messy_dir).collect()
    assert rows and all(None not in list(row) for row in rows)


def test_extraction_with_discovered_layout_matches_measured_layout(spark, sample_dir):
    boxes = predictions.layout_discovery(spark, sample_dir).drop("layout", "words")
    assert collect_sorted_rows(boxes.groupBy("field").count()) == [
        ("header", 1),
        ("name", 125),
        ("price", 125),
        ("probe", 25),
    ]

    scans = archived_scans(Tables(spark, sample_dir).ocr_words, boxes)
    dish_columns = ["file_id", "week_no", "day_no", "slot", "name", "price"]
    for discovered_df, measured_df in (
        (
            explode_dishes(scans).select(*dish_columns),
            extract_menu(spark, sample_dir, layout="two_page").select(*dish_columns),
        ),
        (
            scans.select("file_id", "heading"),
            header_dates(spark, sample_dir).select("file_id", "heading"),
        ),
    ):
        expected = set(measured_df.collect())
        assert len(expected & set(discovered_df.collect())) > 0.9 * len(expected)


def test_dish_positions_are_independent_of_page_chunk_boundaries(
    spark, strained_spark, data
):
    dishes = [
        word
        for n in range(6)
        for word in [("丼", 0.1, 0.2 + n / 20), ("500", 0.3, 0.2 + n / 20)]
    ]
    words = enumerate([("5月", 0.1, 0.1), ("1日", 0.12, 0.1), *dishes], 99_997)
    data.add(ocr_words=[(1, 1, 1, word_seq, *word, 0.012) for word_seq, word in words])
    for session in (spark, strained_spark):
        positions_df = extract_dish_positions(Tables(session, data.path).ocr_words)
        assert collect_sorted_rows(positions_df, "dy", "name_left", "printed.left") == [
            (None, 100, 100),
            *[(50, 100, 100)] * 5,
        ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (predictions.layout_discovery, "ocr_words"),
        (predictions.trial_layouts, "new_design_words"),
    ],
)
def test_new_design_is_discovered_despite_ocr_noise(spark, data, job, table):
    rng = Random(3)
    words, expected = defaultdict(list), set()
    for file_id, week, day_no, slot in product(range(12), range(2), range(3), range(4)):
        x = 0.1 + 0.3 * day_no + rng.uniform(0, 0.003)
        y = 0.2 + 0.4 * week + 0.05 * slot + rng.uniform(0, 0.003)
        name = rng.choice(["カレー", "焼き魚"])
        price = rng.randrange(400, 900)
        words[file_id] += [
            (1, name, x, y),
            (1, "弁当", x + 0.06, y),
            (1, str(price), x + 0.2, y),
        ]
        expected.add((file_id, week, day_no, slot, f"{name}弁当", price))
    words[0] += [(1, "7", 0.5, 0.99), (9, "7", 0.5, 0.5)]
    data.add(
        **{
            table: [
                row
                for file_id in words
                for row in make_word_rows(file_id, words[file_id])
            ]
        }
    )

    boxes = job(spark, data.path).drop("layout", "words")
    dishes = explode_dishes(
        archived_scans(Tables(spark, data.path).read(table), boxes)
    ).filter("name != ''")
    assert (
        set(
            collect_sorted_rows(
                dishes, "file_id", "week_no", "day_no", "slot", "name", "price"
            )
        )
        == expected
    )


@pytest.mark.parametrize("new_scans", [6, 60])
def test_mixed_archive_yields_one_layout_per_design_including_rare_pages(
    spark, data, new_scans
):
    rng = Random(new_scans)
    expected_by_layout = defaultdict(set)
    rows = []
    for file_id in range(-new_scans, 61):
        is_new = file_id < 0
        shape = (4, 3, 4) if is_new else (4 if file_id < 3 else 3, 5, 5)
        dishes = {
            position: (rng.choice(["カレー", "焼き魚"]), rng.randrange(400, 900))
            for position in product(*map(range, shape))
        }
        new_design_words = [
            (1, text, 0.06 + 0.3 * day_no + offset, 0.2 + 0.2 * week + 0.031 * slot)
            for (week, day_no, slot), (name, price) in dishes.items()
            for text, offset in ((name, 0), (str(price), 0.22))
        ]
        dx, dy = rng.uniform(-0.002, 0.002), rng.uniform(-0.002, 0.002)
        words = new_design_words if is_new else make_menu_words("5月1日", dishes)
        rows += make_word_rows(
            file_id, [(page, text, x + dx, y + dy) for page, text, x, y in words]
        )
        expected_by_layout["discovered_2" if is_new else "discovered"] |= {
            (file_id, *position, *dish) for position, dish in dishes.items()
        }

    # Add two tilted scans in which each row slopes down into the next row's position.
    rows += [
        row
        for n in (70, 71)
        for row in make_word_rows(
            n, [(page, text, x, y + x / 40) for page, text, x, y in words]
        )
    ]

    boxes = predictions.layout_discovery(spark, data.add(ocr_words=rows)).drop("words")
    price_box_counts = boxes.filter("field = 'price'").groupBy("layout").count()
    assert collect_sorted_rows(price_box_counts) == [
        ("discovered", 100),
        ("discovered_2", 48),
    ]
    for layout, expected in expected_by_layout.items():
        extracted_df = explode_dishes(
            archived_scans(
                Tables(spark, data.path).ocr_words, get_layout_boxes(boxes, layout)
            )
        )
        assert expected <= set(
            collect_sorted_rows(
                extracted_df, "file_id", "week_no", "day_no", "slot", "name", "price"
            )
        )


def test_trial_menus_match_dishes_and_days_parsed_in_reading_order(spark, sample_dir):
    expected = set()
    documents = query(
        sample_dir,
        "SELECT file_id, list(text ORDER BY word_seq) FROM new_design_words GROUP BY 1",
    )
    for file_id, words in documents:
        dates, name = [], ""
        for prev_word, word in pairwise(
            word for word in words if word != "|" and not word.endswith("kcal")
        ):
            if date_match := re.fullmatch(
                r"(\d+)月(\d+)日", prev_word + word, re.ASCII
            ):
                dates = [*dates, date(2023, *map(int, date_match.groups()))]
                name = ""
            elif dates and name and word.isascii() and word.isdigit():
                expected.add(
                    (
                        file_id,
                        (dates[-1] - dates[0]).days % 365,
                        name.replace("|", "", 1),
                        int(word),
                    )
                )
                name = ""
            else:
                name += word
    dishes = predictions.trial_menus(spark, sample_dir)
    actual = set(
        collect_sorted_rows(
            dishes.selectExpr(
                "file_id", "7 * week_no + day_no AS days_on", "name", "price"
            )
        )
    )
    assert len(expected & actual) > 0.9 * len(expected)
    assert 1 < dishes.select("layout").dropna().distinct().count() < 8
