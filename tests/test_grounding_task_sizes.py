"""Tests that grounding scales to more evidence by increasing task count rather than task size."""

from callsheet.functions.frames import materialize
from callsheet.operators.runlogs.grounding import add_grounding_scores
from tests.compare import to_sorted_tuples
from tests.task_counts import small_task_session, tasks_per_stage


def test_grounding_task_count_scales_with_evidence_size(spark):
    session = small_task_session(spark)
    run_key_exprs = ["'log' AS file_name", "1L AS run_no"]
    runs = session.range(1, numPartitions=1).selectExpr(*run_key_exprs)
    claims = runs.selectExpr(
        "*", "'number' AS kind", "explode(array('12', '99999')) AS claim"
    )

    def get_max_tasks_per_stage(num_rows: int) -> int:
        evidence_df = session.range(num_rows, numPartitions=2).selectExpr(
            *run_key_exprs, "double(id) AS number", "string(NULL) AS date"
        )
        result_values = materialize(evidence_df)
        with tasks_per_stage(session) as task_counts:
            assert to_sorted_tuples(
                add_grounding_scores(runs, claims, result_values),
                "found_claims",
                "evidence_pct",
            ) == [(1, 50.0)]
        return max(task_counts)

    assert get_max_tasks_per_stage(60_000) >= 2 * get_max_tasks_per_stage(5_000)
