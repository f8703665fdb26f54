"""Tests that next week's candidates match the multi-week panel rows. The sales data is synthetic."""

from cratecast.prepare.cell_panel import CellPanel
from tests.support import assert_same_rows, get_physical_plan, records


def test_candidates_match_panel_rows_without_exploding_weeks(spark):
    sales = [(1, 10, {1: 2, 4: 6}), (1, 20, {2: 1}), (2, 20, {3: 5, 4: 1})]
    history_df = spark.createDataFrame(
        sales, "customer_id bigint, product_id bigint, sales map<int, bigint>"
    )
    panel = CellPanel(history_df, all_pairs=True)
    candidates_df = panel.candidates()
    panel_df = panel.rows(weeks=[4, 5])
    assert (
        get_physical_plan(candidates_df).count("Generate")
        == get_physical_plan(panel_df).count("Generate") - 1
    )
    assert candidates_df.count() == 4
    assert_same_rows(
        records(candidates_df),
        records(panel_df.filter("week = 5").select(*candidates_df.columns)),
    )
