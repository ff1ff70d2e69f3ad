import math
from datetime import date

import numpy as np
import pytest

from dockledger.models.anomalies import work_order_anomaly_scores
from dockledger.models.late_shipments import late_shipment_model
from dockledger.models.lead_times import work_order_lead_time_model
from dockledger.models.usage import item_usage_forecast
from tests.support import assert_same_rows, database, movements, table, collect_tuples


def test_late_lines_rank_above_on_time_lines(spark, rough_data, out):
    predictions = collect_tuples(
        late_shipment_model(spark, rough_data, output=str(out)),
        "is_late",
        "late_probability",
    )
    assert all(0 <= probability <= 1 for _, probability in predictions)
    late, on_time = (
        np.array([p for is_late, p in predictions if is_late is label])
        for label in (True, False)
    )
    roc_auc = (np.sign(late[:, None] - on_time).mean() + 1) / 2
    assert roc_auc >= 0.8
    assert (out / "models/late_shipments/metadata").exists()


def test_data_after_cutoff_does_not_leak_into_model(spark, tmp_path, make_data):
    def predict_probabilities(post_cutoff_ship_date: str) -> list[tuple]:
        lines = table(
            "header_id fulfill_org_id request_ship_date actual_ship_date",
            *[(1, 1, "2025-01-05", "2025-01-09"), (1, 2, "2025-01-05", "2025-01-05")]
            * 10,
            (1, 2, "2025-06-05", post_cutoff_ship_date),
            (2, 1, "2025-06-05", post_cutoff_ship_date),
            (2, 2, "2025-06-05", post_cutoff_ship_date),
            (2, None, "2020-01-01", None),
        )
        headers = table(
            "header_id creation_date",
            (1, "2025-07-01"),
            (1, "2025-01-01"),
            (2, "2025-06-01"),
            (2, None),
        )
        predictions_df = late_shipment_model(
            spark, make_data(doo_fulfill_lines_all=lines, doo_headers_all=headers)
        )
        return [row.late_probability for row in sorted(predictions_df.collect())]

    slow_org_prob, fast_org_prob, null_org_prob = predict_probabilities("2025-06-02")
    assert slow_org_prob > 0.5 > fast_org_prob and 0 < null_org_prob < 1
    assert predict_probabilities("2025-07-30") == pytest.approx(
        [slow_org_prob, fast_org_prob, null_org_prob]
    )


def test_late_shipment_model_trains_without_positive_labels(spark, make_data):
    data = make_data(
        doo_headers_all=table(
            "header_id creation_date", (1, "2025-01-01"), (2, "2025-06-01")
        ),
        doo_fulfill_lines_all=table(
            "header_id actual_ship_date",
            (1, "2025-01-02"),
            (2, None),
            request_ship_date="2025-06-05",
        ),
    )
    assert late_shipment_model(spark, data).first().late_probability < 0.5


def test_lead_time_model_outperforms_median_baseline(spark, rough_data):
    (median,) = (
        database(rough_data)
        .sql(
            """
        SELECT median(epoch(actual_completion_date - released_date) / 3600) FROM wie_work_orders_b
        WHERE actual_completion_date > released_date AND actual_completion_date < '2025-05-01'"""
        )
        .fetchall()[0]
    )
    predictions = collect_tuples(
        work_order_lead_time_model(spark, rough_data), "actual_hours", "predicted_hours"
    )
    assert all(0 < predicted < math.inf for _, predicted in predictions)
    actual, predicted = np.array([row for row in predictions if row[0] is not None]).T
    assert np.abs(actual - predicted).mean() <= 0.75 * np.abs(actual - median).mean()


def test_lead_times_are_finite_for_edge_case_orders_with_one_training_row(
    spark, make_data
):
    holdout_rows = [
        (n, "2025-06-01", "2025-05-01", quantity)
        for n, quantity in enumerate([None, 0, -5, "1E17"])
    ]
    orders = table(
        "work_order_id released_date actual_completion_date planned_start_quantity",
        (9, "2025-01-01", "2025-01-03", 1),
        *holdout_rows,
    )
    predictions_df = work_order_lead_time_model(
        spark, make_data(wie_work_orders_b=orders)
    )
    assert_same_rows(predictions_df, [(n, None, 48.0) for n in range(4)])


def test_forecast_with_negative_trend_is_clamped_to_zero(spark, make_data):
    rows = movements(
        "inventory_item_id transaction_date transaction_quantity",
        (1, "2025-06-30", -10),
        (1, "2025-07-01", -20),
        (1, "2025-08-01", -99),
        (2, "2025-05-01", -30),
        (2, "2025-07-01", 99),
        organization_id=1,
    )
    forecast_df = item_usage_forecast(
        spark, make_data(inv_material_txns=rows * 2), today=date(2025, 8, 1), months=3
    )
    assert_same_rows(
        forecast_df, [(1, 1, 2, 10.0, 10.0, 30.0), (2, 1, 1, 10.0, -15.0, 0.0)]
    )


def test_forecast_fits_multi_year_trend(spark, make_data):
    monthly_issues = [
        (f"{2005 + n // 12}-{n % 12 + 1:02}-15", -(n + 1)) for n in range(240)
    ]
    rows = movements(
        "transaction_date transaction_quantity",
        *monthly_issues,
        inventory_item_id=1,
        organization_id=1,
    )
    forecast_df = item_usage_forecast(
        spark, make_data(inv_material_txns=rows), today=date(2025, 1, 1), months=240
    )
    assert_same_rows(forecast_df, [(1, 1, 240, 120.5, 1.0, 241.0)])


def test_injected_anomalies_rank_first_and_report_main_signal(spark, make_data):
    issue, completion, closed = 1, 2, 3
    order_ids = range(100)
    normal_rows = [
        row
        for n in order_ids
        for row in ((n, issue, "2025-01-02", -1), (n, completion, "2025-01-03", 10))
    ]
    anomalous_rows = [
        (7, issue, "2025-03-01", -1),
        (8, completion, "2025-01-03", 90),
        (9, completion, "2025-01-01", 0),
    ]
    data = make_data(
        wie_work_orders_b=table(
            "work_order_id",
            *zip(order_ids),
            planned_start_quantity=10,
            completed_quantity=10,
        )
        + [{"work_order_id": 100}],
        wie_wo_status_history=table(
            "work_order_id",
            *zip(order_ids),
            new_status_id=closed,
            status_change_date="2025-01-04",
        )
        * 2,
        wie_wo_statuses_tl=table(
            "wo_status_id language wo_status_name", (closed, "US", "Closed")
        ),
        inv_transaction_types_vl=table(
            "transaction_type_id transaction_type_name",
            (issue, "Material Issue"),
            (completion, "Product Completion"),
        ),
        inv_material_txns=movements(
            "transaction_source_id transaction_type_id transaction_date transaction_quantity",
            *normal_rows,
            *anomalous_rows,
            transaction_source_type_id=5,
        ),
    )
    ranked = work_order_anomaly_scores(spark, data).orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in ranked] == list(range(1, 102))
    assert {
        row.work_order_id: (row.main_signal, row.flagged_by_rules) for row in ranked[:3]
    } == {
        7: ("hours_booked_after_close", False),
        8: ("percent_output_unreconciled", False),
        9: ("hours_output_before_material", True),
    }
    assert ranked[0].anomaly_score == pytest.approx(
        math.log(101 / 1) + math.log(101 / 3) + math.log(101 / 100)
    )
    assert (
        ranked[-1].work_order_id,
        ranked[-1].anomaly_score,
        ranked[-1].main_signal,
    ) == (100, 0.0, None)
