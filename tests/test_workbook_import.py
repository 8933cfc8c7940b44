"""Tests for shuffle volume during workbook import, using synthetic worksheet data."""

from mealgrid.plans.orders.workbooks import load_workbooks
from mealgrid.sources.outputs import OutputTable
from tests.checks import collect_sorted_rows, count_shuffled_rows


def test_header_lookup_and_read_back_do_not_shuffle_rows(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    shuffled_row_counts = []
    original_replace = OutputTable.replace_partitions
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def spy_replace_partitions(table, df, covering=None):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_replace(table, df, covering)

    monkeypatch.setattr(OutputTable, "replace_partitions", spy_replace_partitions)
    rows = [
        (1, "1,date,name,price"),
        (1, "2,,a,450"),
        (2, "1,price,name"),
        (2, "2,400,b"),
        (3, "2,,c,500"),
    ]
    (tmp_path / "export.csv").write_text(
        "".join(f"{site},2023-05-01,menu_day1,{row}\n" for site, row in rows)
    )
    loaded_df = load_workbooks(session, tmp_path)
    assert shuffled_row_counts == [0, 0] and count_shuffled_rows(loaded_df) == 0
    assert collect_sorted_rows(loaded_df, "site_id", "name", "price") == [
        (1, "a", 450),
        (2, "b", 400),
        (3, None, None),
    ]
