"""Tests for shuffle volume and output size of workbook order lists, using synthetic worksheet data."""

from mealgrid.plans.orders.workbooks import FORM_HEADERS, process_workbooks
from mealgrid.sources.outputs import OutputTable
from tests.builders import day
from tests.checks import list_data_files, collect_sorted_rows, count_shuffled_rows


def test_order_lists_are_written_compactly_without_shuffling_order_lines(
    spark, data, out, tmp_path, monkeypatch
):
    session = spark.newSession()
    shuffled_row_counts = []
    original_replace = OutputTable.replace_partitions
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def spy_replace_partitions(table, df, covering=None):
        if table.location.path.endswith("workbook_order_lists"):
            shuffled_row_counts.append(
                count_shuffled_rows(df) + table.regroup * df.count()
            )
        return original_replace(table, df, covering)

    monkeypatch.setattr(OutputTable, "replace_partitions", spy_replace_partitions)
    rows = [
        f"next_week,1,{','.join(FORM_HEADERS)}",
        "menu_day2,1,date,name,price",
        "menu_day2,2,2023-05-02,b,450",
    ]
    rows += [f"next_week,{row_no},aki,あり,a,b,c,d,e" for row_no in range(2, 202)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.csv").write_text(
        "".join(f"1,2023-05-01,{row}\n" for row in rows), encoding="utf-8"
    )
    order_lines_df = process_workbooks(
        session, tmp_path / "in", data.path, output_dir=out
    )
    assert (
        collect_sorted_rows(order_lines_df, "menu_date", "portions")
        == [(None, None)] * 800 + [(day("05-02"), 200)] * 200
    )
    assert 200 <= sum(shuffled_row_counts) < 210
    assert (
        sum(
            file.stat().st_size
            for file in list_data_files(out / "workbook_order_lists")
        )
        < 5_000
    )
