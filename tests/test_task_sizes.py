"""Order count merges scale with form volume by adding tasks, keeping task size bounded."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from mealgrid.operators.skew import MAX_HELD_ROWS_SETTING
from mealgrid.plans.orders.merges import late_order_restatement
from mealgrid.sources.merged import MergedTable
from tests.builders import form
from tests.checks import collect_sorted_rows


def max_partition_rows(df):
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_restatement_partition_sizes_are_bounded(spark, data, monkeypatch):
    session = spark.newSession()
    max_partition_sizes = []
    original_merge = MergedTable.merge
    session.conf.set(MAX_HELD_ROWS_SETTING, "100")

    def spy_merge(table, updates):
        max_partition_sizes.append(max_partition_rows(updates))
        return original_merge(table, updates)

    monkeypatch.setattr(MergedTable, "merge", spy_merge)
    data.add(
        order_forms=[
            form(n, "aki", "a", site=n // 2, saved=f"04-{27 + n % 2}")
            for n in range(3_000)
        ]
    )
    changes_df = late_order_restatement(session, data.path)
    assert collect_sorted_rows(
        changes_df, "site_id", "reported_portions", "final_portions"
    ) == [(n, 1, 2) for n in range(1_500)]
    assert (
        len(max_partition_sizes) == 4
        and max(*max_partition_sizes, max_partition_rows(changes_df)) < 150
    )
