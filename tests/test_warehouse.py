import os

from quayside.plans import constraints
from quayside.plans.warehouse import DERIVED_MODELS, Warehouse


def _reads_stored_files(df) -> bool:
    """True when the plan is a plain scan of written files, with no upstream model left."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "Relation" in plan and "Aggregate" not in plan and "Join" not in plan


def test_derived_models_are_stored_once_and_staging_is_not(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    stored = Warehouse.from_root(spark, root, materialize=DERIVED_MODELS)
    recomputed = Warehouse.from_root(spark, root)

    assert _reads_stored_files(stored.orders_current)
    assert _reads_stored_files(stored.dim_customer)
    assert _reads_stored_files(stored.fct_orders)
    assert not any(p.startswith(stored._run_dir) for p in stored.stg_order_headers.inputFiles())

    report = sorted(map(tuple, constraints.constraint_report(stored).collect()))
    expected = sorted(map(tuple, constraints.constraint_report(recomputed).collect()))
    assert report == expected and len(report) > 0
