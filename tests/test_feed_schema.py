"""Fields and value types of landed responses."""

from __future__ import annotations

from smogline.plans.feed_schema import feed_schema
from tests.helpers import landed


def test_fields_are_read_from_few_bodies_at_a_time(spark):
    # Made-up bodies.
    fields = feed_schema(landed(spark, [{"location_id": i, "body": {"a": [i]}} for i in range(3)]))
    assert {(r["path"], r["type"], r["documents"]) for r in fields.collect()} == {("a", "array", 3), ("a[]", "number", 3)}
    # Arrow batches hold thousands of bodies, however large.
    plan = fields._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
